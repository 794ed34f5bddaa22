"""Each query's result stated as plain SQL for DuckDB, as an independent check.

The statements read the six raw tables as views named ``bank``,
``credit_card``, ``stripe``, ``subscriptions``, ``subscription_details`` and
``app_user``. They follow the row-by-row definitions (join every charge to
every matching row, then aggregate) rather than the Spark plans, which
pre-aggregate and salt; equal results show the two are the same query.
Money sums go through DECIMAL(18,2) cents, as in the Spark code.
"""

from __future__ import annotations

STG_USER_CTE = """
stg_user AS (
    SELECT user_id, password, first_name, last_name, username, email, avatar, gender,
           phone_number, social_insurance_number, date_of_birth, role, city, street_name,
           street_address, CAST(zip_code AS BIGINT) AS zip_code, state, country,
           CAST(lat AS DOUBLE) AS lat, CAST(lng AS DOUBLE) AS long,
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(dt_current_timestamp) AS dt_timestamp
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id
                                     ORDER BY dt_current_timestamp DESC NULLS LAST, id DESC NULLS LAST,
                                              synced_at DESC NULLS LAST, avatar DESC NULLS LAST) AS rn
        FROM app_user
    ) WHERE rn = 1
)"""



def _key_part(value: str) -> str:
    return f"coalesce(length(CAST({value} AS VARCHAR)) || ':' || CAST({value} AS VARCHAR), 'null;')"


DATE_KEY = "md5(coalesce(strftime(dt_timestamp, '%Y-%m-%d %H:%M:%S.%g'), 'null;'))"

# Every combination of a user's rows in the four linked tables, then the charges that belong to it.
FACT_CTE = STG_USER_CTE + f""",
charged AS (SELECT DISTINCT user_id FROM subscription_details WHERE user_id IS NOT NULL),
combinations AS (
    SELECT user_id, subscriptions.id AS subscription_id, credit_card.id AS credit_card_id, stripe.id AS stripe_id
    FROM charged LEFT JOIN bank USING (user_id) LEFT JOIN stripe USING (user_id)
                 LEFT JOIN credit_card USING (user_id) LEFT JOIN subscriptions USING (user_id)
),
loaded AS (SELECT user_id, {DATE_KEY} AS date_id FROM stg_user WHERE dt_timestamp IS NOT NULL),
fact_transactions AS (
    SELECT charge.id AS transaction_id, charge.user_id, subscription_id, credit_card_id, stripe_id, date_id,
           quantity, revenue, discount_amount, revenue - discount_amount AS net_revenue, rating
    FROM subscription_details AS charge
    LEFT JOIN combinations ON combinations.user_id = charge.user_id
    LEFT JOIN loaded ON loaded.user_id = charge.user_id
)"""

TWP_CTE = FACT_CTE + """,
transactions_with_plan AS (
    SELECT f.*, s.plan, s.status, s.payment_method, s.subscription_term, s.payment_term
    FROM fact_transactions f JOIN subscriptions s ON f.subscription_id = s.id
)"""


def _money(expr: str) -> str:
    return f"CAST(SUM(CAST(ROUND({expr}, 2) AS DECIMAL(18,2))) AS DOUBLE)"


STG_BANK_SQL = """
SELECT id AS bank_id, user_id, CAST(account_number AS BIGINT) AS account_number, iban, bank_name,
       CAST(routing_number AS BIGINT) AS routing_number, swift_bic
FROM bank"""

STG_CREDIT_CARD_SQL = """
SELECT id AS credit_card_id, user_id, credit_card_number, credit_card_expiry_date, credit_card_type
FROM credit_card"""

STG_STRIPE_SQL = """
SELECT id AS stripe_id, user_id, token, CAST(ccv AS BIGINT) AS ccv, CAST(ccv_amex AS BIGINT) AS ccv_amex
FROM stripe"""

STG_SUBSCRIPTION_SQL = """
SELECT id AS subscription_id, user_id, plan, status, payment_method, subscription_term, payment_term
FROM subscriptions"""

STG_SUBSCRIPTION_DETAILS_SQL = """
SELECT id AS subscription_details_id, user_id, CAST(revenue AS DOUBLE) AS revenue,
       CAST(quantity AS BIGINT) AS quantity, CAST(discount_amount AS DOUBLE) AS discount_amount,
       CAST(rating AS BIGINT) AS rating
FROM subscription_details"""

STG_USER_SQL = "WITH " + STG_USER_CTE + " SELECT * FROM stg_user"

DIM_BANK_SQL = """
SELECT id AS bank_id, CAST(account_number AS BIGINT) AS account_number, iban, bank_name,
       CAST(routing_number AS BIGINT) AS routing_number, swift_bic
FROM bank"""

DIM_CREDIT_CARD_SQL = """
SELECT id AS credit_card_id, credit_card_number, credit_card_expiry_date, credit_card_type
FROM credit_card"""

DIM_STRIPE_SQL = """
SELECT id AS stripe_id, token, CAST(ccv AS BIGINT) AS ccv, CAST(ccv_amex AS BIGINT) AS ccv_amex
FROM stripe"""

DIM_SUBSCRIPTION_SQL = """
SELECT id AS subscription_id, plan, status, payment_method, subscription_term, payment_term
FROM subscriptions"""

DIM_USER_SQL = "WITH " + STG_USER_CTE + """
SELECT user_id, password, first_name, last_name, username, email, avatar, gender, phone_number,
       social_insurance_number, date_of_birth, role
FROM stg_user"""

DIM_ADDRESS_SQL = "WITH " + STG_USER_CTE + f"""
SELECT md5(concat({_key_part('city')}, {_key_part('street_name')}, {_key_part('zip_code')},
                  {_key_part('CASE WHEN lat = 0 THEN 0.0::DOUBLE ELSE lat END')},
                  {_key_part('CASE WHEN long = 0 THEN 0.0::DOUBLE ELSE long END')})) AS address_id,
       city, street_name, street_address, zip_code, state, country, lat, long
FROM stg_user"""

DIM_DATE_SQL = "WITH " + STG_USER_CTE + f"""
SELECT {DATE_KEY} AS date_id,
       CAST(hour(dt_timestamp) AS INTEGER) AS hour,
       CAST(day(dt_timestamp) AS INTEGER) AS day_of_month,
       CAST(isodow(dt_timestamp) AS INTEGER) AS day_of_week,
       CAST(week(dt_timestamp) AS INTEGER) AS week,
       CAST(month(dt_timestamp) AS INTEGER) AS month,
       CAST(quarter(dt_timestamp) AS INTEGER) AS quarter,
       CAST(year(dt_timestamp) AS INTEGER) AS year,
       dt_timestamp
FROM (SELECT DISTINCT dt_timestamp FROM stg_user)"""

FACT_TRANSACTIONS_SQL = "WITH " + FACT_CTE + " SELECT * FROM fact_transactions"

TRANSACTIONS_WITH_PLAN_SQL = "WITH " + TWP_CTE + " SELECT * FROM transactions_with_plan"

NET_REVENUE_BY_PLAN_SQL = "WITH " + TWP_CTE + f"""
SELECT plan, {_money('net_revenue')} AS total_net_revenue
FROM transactions_with_plan GROUP BY plan"""

AVG_DISCOUNT_BY_PLAN_SQL = "WITH " + TWP_CTE + """
SELECT plan,
       CAST(SUM(CAST(ROUND(discount_amount, 2) AS DECIMAL(18,2))) AS DOUBLE)
         / NULLIF(COUNT(discount_amount), 0) AS avg_discount_amount
FROM transactions_with_plan GROUP BY plan"""

REVENUE_BY_PLAN_AND_STATUS_SQL = "WITH " + TWP_CTE + f"""
SELECT plan, status, COUNT(*) AS rows, {_money('net_revenue')} AS total_net_revenue,
       CAST(SUM(quantity) AS DOUBLE) / NULLIF(COUNT(quantity), 0) AS avg_quantity
FROM transactions_with_plan GROUP BY plan, status"""

REVENUE_BY_PAYMENT_METHOD_SQL = "WITH " + TWP_CTE + f"""
SELECT payment_method, COUNT(*) AS rows, {_money('net_revenue')} AS total_net_revenue,
       {_money('discount_amount')} AS total_discount
FROM transactions_with_plan GROUP BY payment_method"""

RATING_BY_PLAN_SQL = "WITH " + TWP_CTE + """
SELECT plan, COUNT(rating) AS rated,
       CAST(SUM(rating) AS DOUBLE) / NULLIF(COUNT(rating), 0) AS avg_rating,
       CAST(COUNT(CASE WHEN rating IN (1, 2) THEN 1 END) AS DOUBLE) / NULLIF(COUNT(rating), 0) AS low_share
FROM transactions_with_plan GROUP BY plan"""

DISCOUNT_SHARE_BY_PLAN_SQL = "WITH " + TWP_CTE + f""",
both_known AS (SELECT * FROM transactions_with_plan
               WHERE revenue IS NOT NULL AND discount_amount IS NOT NULL),
sums AS (
    SELECT plan, {_money('revenue')} AS gross, {_money('discount_amount')} AS discount,
           COUNT(CASE WHEN discount_amount > revenue THEN 1 END) AS over_discounted
    FROM both_known GROUP BY plan)
SELECT plan, gross, discount, discount / NULLIF(gross, 0) AS discount_share, over_discounted FROM sums"""

NET_REVENUE_BY_PLAN_AND_MONTH_SQL = "WITH " + TWP_CTE + f""",
dim_date AS (
    SELECT {DATE_KEY} AS date_id, CAST(year(dt_timestamp) AS INTEGER) AS year,
           CAST(month(dt_timestamp) AS INTEGER) AS month
    FROM (SELECT DISTINCT dt_timestamp FROM stg_user))
SELECT t.plan, d.year, d.month, COUNT(*) AS rows, {_money('t.net_revenue')} AS total_net_revenue
FROM transactions_with_plan t LEFT JOIN dim_date d ON t.date_id = d.date_id
GROUP BY t.plan, d.year, d.month"""

REVENUE_BY_CARD_TYPE_SQL = "WITH " + FACT_CTE + f"""
SELECT c.credit_card_type, COUNT(*) AS rows, {_money('f.net_revenue')} AS total_net_revenue
FROM fact_transactions f JOIN credit_card c ON f.credit_card_id = c.id
GROUP BY c.credit_card_type"""

REVENUE_BY_COUNTRY_SQL = "WITH " + FACT_CTE + f"""
SELECT u.country, COUNT(*) AS rows, COUNT(DISTINCT f.user_id) AS users,
       {_money('f.net_revenue')} AS total_net_revenue
FROM fact_transactions f LEFT JOIN stg_user u ON f.user_id = u.user_id
GROUP BY u.country"""

TOP_USERS_BY_NET_REVENUE_SQL = "WITH " + FACT_CTE + f""",
totals AS (
    SELECT user_id, {_money('net_revenue')} AS total_net_revenue, COUNT(*) AS rows
    FROM fact_transactions WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY total_net_revenue DESC, user_id ASC) AS INTEGER) AS rank,
       user_id, total_net_revenue, rows
FROM totals WHERE total_net_revenue IS NOT NULL
ORDER BY total_net_revenue DESC, user_id ASC LIMIT 100"""

REVENUE_INFLATION_BY_PLAN_SQL = "WITH " + TWP_CTE + f""",
reported AS (SELECT plan, {_money('net_revenue')} AS reported FROM transactions_with_plan GROUP BY plan),
pairs AS (SELECT transaction_id, plan, MAX(net_revenue) AS net_revenue
          FROM transactions_with_plan GROUP BY transaction_id, plan),
distinct_charges AS (SELECT plan, {_money('net_revenue')} AS distinct_charges FROM pairs GROUP BY plan)
SELECT r.plan, r.reported, d.distinct_charges, r.reported / NULLIF(d.distinct_charges, 0) AS inflation
FROM reported r LEFT JOIN distinct_charges d ON r.plan IS NOT DISTINCT FROM d.plan"""


# Data checks ---------------------------------------------------------------------------

CHECK_NOT_NULL_SQL = """
SELECT 'bank' AS table_name, 'id' AS column_name, id, user_id FROM bank WHERE id IS NULL
UNION ALL SELECT 'credit_card', 'id', id, user_id FROM credit_card WHERE id IS NULL
UNION ALL SELECT 'stripe', 'id', id, user_id FROM stripe WHERE id IS NULL
UNION ALL SELECT 'subscriptions', 'id', id, user_id FROM subscriptions WHERE id IS NULL
UNION ALL SELECT 'subscription_details', 'id', id, user_id FROM subscription_details WHERE id IS NULL
UNION ALL SELECT 'app_user', 'id', id, user_id FROM app_user WHERE id IS NULL
UNION ALL SELECT 'app_user', 'user_id', id, user_id FROM app_user WHERE user_id IS NULL"""


def _unique(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
            f"COUNT(*) AS occurrences FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING COUNT(*) > 1")


CHECK_UNIQUE_SQL = "\nUNION ALL ".join(
    [_unique(t, "id") for t in ("subscription_details", "subscriptions", "credit_card", "bank", "stripe")]
    + [_unique("app_user", "user_id")])

_ACCEPTED = {
    ("subscriptions", "plan"): "'Standard', 'Basic', 'Platinum', 'Gold', 'Bronze'",
    ("subscriptions", "status"): "'Active', 'Idle', 'Blocked', 'Cancelled'",
    ("subscriptions", "payment_method"):
        "'Google Pay', 'Credit Card', 'Paypal', 'Bitcoins', 'Money Transfer', 'Alipay'",
    ("subscriptions", "subscription_term"): "'Weekly', 'Monthly', 'Yearly', 'Lifetime', 'Quinquennal'",
    ("subscriptions", "payment_term"):
        "'Full Subscription', 'Monthly Payment', 'Payment in Advance', 'Pay per Use'",
    ("credit_card", "credit_card_type"): "'visa', 'mastercard', 'discover', 'diners_club', 'laser'",
    ("stripe", "token"): "'tok_visa', 'tok_mastercard', 'tok_discover'",
    ("app_user", "gender"): "'Male', 'Female', 'Other'",
}

CHECK_ACCEPTED_VALUES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, COUNT(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({values}) GROUP BY {c}"
    for (t, c), values in _ACCEPTED.items())

_RELATIONSHIPS = (
    ("bank", "user_id", "app_user", "user_id"),
    ("credit_card", "user_id", "app_user", "user_id"),
    ("stripe", "user_id", "app_user", "user_id"),
    ("subscriptions", "user_id", "app_user", "user_id"),
    ("subscription_details", "user_id", "app_user", "user_id"),
    ("app_user", "credit_card_id", "credit_card", "id"),
    ("app_user", "subscription_id", "subscriptions", "id"),
    ("stripe", "valid_card", "credit_card", "credit_card_number"),
)

CHECK_RELATIONSHIPS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS table_name, '{cc}' AS column_name, id, CAST({cc} AS VARCHAR) AS value FROM {c} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, cc, p, pc in _RELATIONSHIPS)

QUARANTINE_BAD_ROWS_SQL = """
SELECT s.id, s.user_id,
       list_filter([
         CASE WHEN s.id IS NULL THEN 'null_id' END,
         CASE WHEN s.plan NOT IN ('Standard', 'Basic', 'Platinum', 'Gold', 'Bronze') THEN 'bad_plan' END,
         CASE WHEN s.status NOT IN ('Active', 'Idle', 'Blocked', 'Cancelled') THEN 'bad_status' END,
         CASE WHEN s.payment_method NOT IN ('Google Pay', 'Credit Card', 'Paypal', 'Bitcoins',
                                            'Money Transfer', 'Alipay') THEN 'bad_payment_method' END,
         CASE WHEN s.subscription_term NOT IN ('Weekly', 'Monthly', 'Yearly', 'Lifetime', 'Quinquennal')
              THEN 'bad_subscription_term' END,
         CASE WHEN s.payment_term NOT IN ('Full Subscription', 'Monthly Payment', 'Payment in Advance',
                                          'Pay per Use') THEN 'bad_payment_term' END,
         CASE WHEN s.user_id IS NOT NULL AND s.user_id NOT IN (SELECT user_id FROM app_user WHERE user_id IS NOT NULL)
              THEN 'unknown_user' END], lambda x: x IS NOT NULL) AS reasons
FROM subscriptions s"""


# Raw-layer reports ------------------------------------------------------------------------

_TEXT_LOAD = "date_diff('second', TIMESTAMP '1970-01-01 00:00:00', try_strptime(dt_current_timestamp, '%Y-%m-%d %H:%M:%S'))"
_SYNC_EPOCH = "CAST(floor(epoch_us(synced_at) / 1000000) AS BIGINT)"
_SYNC_DAY = "CAST(timezone('UTC', synced_at) AS DATE)"

PLAN_STATUS_MATRIX_SQL = """
SELECT plan, status, COUNT(*) AS subscriptions, COUNT(DISTINCT user_id) AS users
FROM subscriptions GROUP BY plan, status"""

CANCELLATION_RATE_BY_TERM_SQL = """
SELECT subscription_term, payment_method, COUNT(*) AS subscriptions,
       COUNT(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       CAST(COUNT(*) FILTER (WHERE status = 'Cancelled') AS DOUBLE) / COUNT(*) AS cancel_rate
FROM subscriptions GROUP BY subscription_term, payment_method"""

USER_NET_REVENUE_SQL = f"""
SELECT user_id, COUNT(*) AS charges, CAST(SUM(quantity) AS BIGINT) AS quantity,
       {_money('revenue')} AS revenue, {_money('discount_amount')} AS discount,
       {_money('CASE WHEN revenue IS NOT NULL AND discount_amount IS NOT NULL THEN revenue - discount_amount END')}
         AS net_revenue,
       AVG(rating) AS avg_rating, MIN(synced_at) AS first_sync, MAX(synced_at) AS last_sync
FROM subscription_details WHERE user_id IS NOT NULL GROUP BY user_id"""

HEAVY_HITTER_USERS_SQL = """
WITH c AS (SELECT user_id, COUNT(*) AS n FROM subscription_details WHERE user_id IS NOT NULL GROUP BY user_id),
     t AS (SELECT COUNT(*) AS total FROM subscription_details)
SELECT user_id, n AS est_rows, CAST(n AS DOUBLE) / total AS share FROM c, t WHERE n >= ceil(0.01 * total)"""

DEDUP_RAW_ROWS_SQL = """
SELECT id, user_id, revenue, quantity, discount_amount, rating, synced_at, COUNT(*) AS copies
FROM subscription_details GROUP BY ALL"""

UNION_DAILY_BATCHES_SQL = f"""
SELECT * FROM subscription_details WHERE {_SYNC_DAY} = DATE '2025-01-15'
UNION ALL
SELECT * FROM subscription_details WHERE {_SYNC_DAY} = DATE '2025-01-16'"""

_LOADS = f"""
loads AS (
    SELECT 'bank' AS table_name, {_TEXT_LOAD} AS load_s, {_SYNC_EPOCH} AS sync_s FROM bank
    UNION ALL SELECT 'credit_card', {_TEXT_LOAD}, {_SYNC_EPOCH} FROM credit_card
    UNION ALL SELECT 'stripe', {_TEXT_LOAD}, {_SYNC_EPOCH} FROM stripe
    UNION ALL SELECT 'subscriptions', {_TEXT_LOAD}, {_SYNC_EPOCH} FROM subscriptions
    UNION ALL SELECT 'app_user', dt_current_timestamp, {_SYNC_EPOCH} FROM app_user
)"""

MISSING_BATCHES_SQL = "WITH " + _LOADS + """,
present AS (SELECT DISTINCT table_name, CAST(floor(load_s / 7200) * 7200 AS BIGINT) AS batch
            FROM loads WHERE load_s IS NOT NULL),
per_batch AS (SELECT batch, COUNT(*) AS present_in FROM present GROUP BY batch),
names AS (SELECT unnest(['bank', 'credit_card', 'stripe', 'subscriptions', 'app_user']) AS table_name)
SELECT to_timestamp(b.batch) AS batch_start, n.table_name, CAST(b.present_in AS INTEGER) AS present_in
FROM per_batch b CROSS JOIN names n
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.batch = b.batch AND p.table_name = n.table_name)"""

LATE_ROWS_REPORT_SQL = "WITH " + _LOADS + """,
timed AS (
    SELECT table_name, load_s, sync_s,
           CASE WHEN floor(load_s / 86400) * 86400 + 10800 > load_s THEN floor(load_s / 86400) * 86400 + 10800
                ELSE floor(load_s / 86400) * 86400 + 10800 + 86400 END AS expected
    FROM loads WHERE load_s IS NOT NULL)
SELECT table_name, CAST(to_timestamp(floor(load_s / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS load_day,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE sync_s >= expected + 86400) AS late_rows,
       CAST(MAX(CASE WHEN sync_s >= expected + 86400 THEN floor((sync_s - expected) / 86400) END) AS INTEGER)
         AS max_delay_days
FROM timed GROUP BY 1, 2"""

SOURCE_FRESHNESS_SQL = f"""
WITH t AS (
    SELECT 'bank' AS table_name, MAX({_TEXT_LOAD}) AS l, MAX(synced_at) AS s FROM bank
    UNION ALL SELECT 'credit_card', MAX({_TEXT_LOAD}), MAX(synced_at) FROM credit_card
    UNION ALL SELECT 'stripe', MAX({_TEXT_LOAD}), MAX(synced_at) FROM stripe
    UNION ALL SELECT 'subscriptions', MAX({_TEXT_LOAD}), MAX(synced_at) FROM subscriptions
    UNION ALL SELECT 'subscription_details', NULL, MAX(synced_at) FROM subscription_details
    UNION ALL SELECT 'app_user', MAX(dt_current_timestamp), MAX(synced_at) FROM app_user)
SELECT table_name, to_timestamp(l) AS newest_load, s AS newest_sync,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-08-01 00:00:00+00') - epoch_us(s)) / 3600000000) AS BIGINT) AS lag_hours,
       floor((epoch_us(TIMESTAMPTZ '2025-08-01 00:00:00+00') - epoch_us(s)) / 3600000000) > 24 AS stale
FROM t"""

DISTINCT_USER_IDS_SQL = """
WITH u AS (
    SELECT DISTINCT user_id, 'bank' AS t FROM bank
    UNION SELECT DISTINCT user_id, 'credit_card' FROM credit_card
    UNION SELECT DISTINCT user_id, 'stripe' FROM stripe
    UNION SELECT DISTINCT user_id, 'subscriptions' FROM subscriptions
    UNION SELECT DISTINCT user_id, 'subscription_details' FROM subscription_details
    UNION SELECT DISTINCT user_id, 'app_user' FROM app_user)
SELECT user_id, CAST(COUNT(*) AS INTEGER) AS in_tables, bool_or(t = 'app_user') AS has_profile
FROM u WHERE user_id IS NOT NULL GROUP BY user_id"""

_FIRST_IDS = """
first_card AS (
    SELECT user_id, arg_min(id, (dt_current_timestamp IS NULL, dt_current_timestamp, id)) AS credit_card_id
    FROM credit_card WHERE user_id IS NOT NULL GROUP BY user_id),
first_sub AS (
    SELECT user_id, arg_min(id, (dt_current_timestamp IS NULL, dt_current_timestamp, id)) AS subscription_id
    FROM subscriptions WHERE user_id IS NOT NULL GROUP BY user_id),
expected AS (
    SELECT coalesce(c.user_id, s.user_id) AS user_id, c.credit_card_id, s.subscription_id
    FROM first_card c FULL JOIN first_sub s ON c.user_id = s.user_id)"""

FIRST_CARD_AND_SUBSCRIPTION_SQL = "WITH " + _FIRST_IDS + " SELECT * FROM expected"

RECONCILE_USER_LINKS_SQL = "WITH " + _FIRST_IDS + """,
actual AS (SELECT DISTINCT user_id, credit_card_id, subscription_id FROM app_user WHERE user_id IS NOT NULL)
(SELECT *, 'actual' AS side FROM (SELECT * FROM actual EXCEPT SELECT * FROM expected))
UNION ALL
(SELECT *, 'expected' AS side FROM (SELECT * FROM expected EXCEPT SELECT * FROM actual))"""

STRIPE_EXPIRY_MISMATCH_SQL = """
SELECT s.id AS stripe_id, s.user_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM credit_card c WHERE c.user_id = s.user_id
                                                           AND c.credit_card_number = s.valid_card)
            THEN 'no_card' ELSE 'expiry_mismatch' END AS reason
FROM stripe s
WHERE NOT EXISTS (SELECT 1 FROM credit_card c
                  WHERE c.user_id = s.user_id AND c.credit_card_number = s.valid_card
                    AND split_part(c.credit_card_expiry_date, '-', 1) = s.year
                    AND split_part(c.credit_card_expiry_date, '-', 2) = s.month)"""

FACT_FANOUT_AUDIT_SQL = """
WITH n AS (
    SELECT d.id AS transaction_id, d.user_id,
           (SELECT COUNT(*) FROM subscriptions x WHERE x.user_id = d.user_id) AS n_subscription,
           (SELECT COUNT(*) FROM credit_card x WHERE x.user_id = d.user_id) AS n_card,
           (SELECT COUNT(*) FROM stripe x WHERE x.user_id = d.user_id) AS n_stripe,
           (SELECT COUNT(*) FROM bank x WHERE x.user_id = d.user_id) AS n_bank
    FROM subscription_details d)
SELECT *, CAST(greatest(n_subscription, 1) * greatest(n_card, 1) * greatest(n_stripe, 1)
               * greatest(n_bank, 1) AS BIGINT) AS fact_rows
FROM n WHERE greatest(n_subscription, 1) * greatest(n_card, 1) * greatest(n_stripe, 1) * greatest(n_bank, 1) > 1"""

_LATEST_PLAN = """
latest_plan AS (
    SELECT user_id, plan FROM (
        SELECT user_id, plan, row_number() OVER (PARTITION BY user_id
                                                 ORDER BY dt_current_timestamp DESC NULLS LAST, id DESC) AS rn
        FROM subscriptions WHERE user_id IS NOT NULL) WHERE rn = 1)"""

NEGATIVE_NET_REVENUE_CHARGES_SQL = "WITH " + _LATEST_PLAN + """
SELECT d.id AS transaction_id, d.user_id, d.revenue, d.discount_amount,
       d.revenue - d.discount_amount AS net_revenue, p.plan
FROM subscription_details d LEFT JOIN latest_plan p ON d.user_id = p.user_id
WHERE d.revenue IS NOT NULL AND d.discount_amount IS NOT NULL AND d.revenue - d.discount_amount < 0"""

ORPHAN_CHARGES_SQL = f"""
SELECT {_SYNC_DAY} AS sync_day, COUNT(*) AS orphan_rows, COUNT(DISTINCT user_id) AS orphan_users,
       coalesce({_money('CASE WHEN revenue IS NOT NULL AND discount_amount IS NOT NULL THEN revenue - discount_amount END')}, 0.0)
         AS orphan_net_revenue
FROM subscription_details
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM app_user WHERE user_id IS NOT NULL)
GROUP BY 1"""

ADDRESS_COLLISIONS_SQL = "WITH " + STG_USER_CTE + """
SELECT city, street_name, zip_code, lat, long, COUNT(*) AS users,
       COUNT(DISTINCT street_address) AS distinct_street_addresses
FROM stg_user GROUP BY city, street_name, zip_code, lat, long HAVING COUNT(*) >= 2"""

EXPIRED_CARD_ACTIVE_USERS_SQL = """
WITH cards AS (
    SELECT user_id, CAST(try_strptime(credit_card_expiry_date, '%Y-%m-%d') AS DATE) AS expiry
    FROM credit_card WHERE user_id IS NOT NULL),
per_user AS (
    SELECT user_id, MAX(expiry) AS latest_expiry, COUNT(*) AS cards,
           bool_and(last_day(expiry) < DATE '2025-07-01') AS all_expired
    FROM cards WHERE expiry IS NOT NULL GROUP BY user_id)
SELECT user_id, latest_expiry, cards FROM per_user
WHERE all_expired AND user_id IN (SELECT user_id FROM subscriptions WHERE status = 'Active')"""

SIGNUP_COHORTS_SQL = f"""
WITH first AS (
    SELECT user_id, MIN(dt_current_timestamp) AS f FROM app_user
    WHERE user_id IS NOT NULL AND dt_current_timestamp IS NOT NULL GROUP BY user_id),
cohort AS (SELECT user_id, CAST(date_trunc('month', TIMESTAMP '1970-01-01' + to_seconds(f)) AS DATE) AS cohort_month
           FROM first),
cancelled AS (SELECT DISTINCT user_id FROM subscriptions WHERE status = 'Cancelled'),
charges AS (
    SELECT user_id, COUNT(*) AS n,
           SUM(CASE WHEN revenue IS NOT NULL AND discount_amount IS NOT NULL
                    THEN CAST(ROUND(revenue - discount_amount, 2) AS DECIMAL(18,2)) END) AS net
    FROM subscription_details WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT c.cohort_month, COUNT(*) AS users, COUNT(x.user_id) AS cancelled_users,
       CAST(coalesce(SUM(ch.n), 0) AS BIGINT) AS charges,
       coalesce(CAST(SUM(ch.net) AS DOUBLE), 0.0) AS net_revenue
FROM cohort c LEFT JOIN cancelled x ON c.user_id = x.user_id LEFT JOIN charges ch ON c.user_id = ch.user_id
GROUP BY c.cohort_month"""

USER_PROFILE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM app_user WHERE user_id IS NOT NULL AND dt_current_timestamp IS NOT NULL),
n AS (
    SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, id, email, city, street_address, zip_code,
           TIMESTAMP '1970-01-01' + to_seconds(dt_current_timestamp) AS valid_from,
           lead(TIMESTAMP '1970-01-01' + to_seconds(dt_current_timestamp)) OVER w AS valid_to
    FROM v WINDOW w AS (PARTITION BY user_id ORDER BY dt_current_timestamp, id))
SELECT *, valid_to IS NULL AS is_current FROM n"""

REPLICATE_RAW_TABLES_SQL = """
SELECT 'bank' AS table_name, COUNT(*) AS rows_copied FROM bank
UNION ALL SELECT 'credit_card', COUNT(*) FROM credit_card
UNION ALL SELECT 'stripe', COUNT(*) FROM stripe
UNION ALL SELECT 'subscriptions', COUNT(*) FROM subscriptions
UNION ALL SELECT 'subscription_details', COUNT(*) FROM subscription_details
UNION ALL SELECT 'app_user', COUNT(*) FROM app_user"""

LOAD_BATCH_APPEND_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows_appended FROM {t} "
    f"WHERE CAST(timezone('UTC', synced_at) AS DATE) = DATE '2025-01-15'"
    for t in ("bank", "credit_card", "stripe", "subscriptions", "subscription_details", "app_user"))

MERGE_USER_UPDATES_SQL = STG_USER_SQL

INCREMENTAL_FACT_REFRESH_SQL = FACT_TRANSACTIONS_SQL

PLAN_TRANSITIONS_SQL = """
WITH ordered AS (
    SELECT user_id, plan,
           lead(plan) OVER w AS to_plan, lead(id) OVER w AS next_id
    FROM subscriptions WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY dt_current_timestamp ASC NULLS LAST, id ASC))
SELECT plan AS from_plan, to_plan, COUNT(*) AS transitions, COUNT(DISTINCT user_id) AS users
FROM ordered WHERE next_id IS NOT NULL GROUP BY plan, to_plan"""

CHARGES_BY_SYNC_DAY_SQL = f"""
SELECT CAST(timezone('UTC', synced_at) AS DATE) AS sync_day, COUNT(*) AS charges,
       COUNT(DISTINCT user_id) AS users, {_money('revenue')} AS revenue,
       {_money('discount_amount')} AS discount,
       {_money('CASE WHEN revenue IS NOT NULL AND discount_amount IS NOT NULL THEN revenue - discount_amount END')}
         AS net_revenue
FROM subscription_details GROUP BY 1"""

# Brute force on purpose: all user pairs sharing an identifier, then reachability.
LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, 'card:' || credit_card_number AS link FROM credit_card
    WHERE user_id IS NOT NULL AND credit_card_number IS NOT NULL
    UNION
    SELECT DISTINCT user_id, 'iban:' || iban FROM bank WHERE user_id IS NOT NULL AND iban IS NOT NULL),
pairs AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM links a JOIN links b ON a.link = b.link),
reach(u, v) AS (
    SELECT u, v FROM pairs
    UNION
    SELECT r.u, p.v FROM reach r JOIN pairs p ON r.v = p.u),
comp AS (SELECT u AS user_id, MIN(v) AS component_id FROM reach GROUP BY u),
sizes AS (SELECT component_id, COUNT(*) AS size FROM comp GROUP BY component_id)
SELECT c.user_id, c.component_id, s.size FROM comp c JOIN sizes s ON c.component_id = s.component_id
WHERE s.size >= 2"""


def _suite_sql() -> str:
    """The 45 checks as one statement: 29 on raw tables, 16 on the built dimensions and fact."""
    parts = []

    def not_null(t, c):
        parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, "
                     f"COUNT(*) FILTER (WHERE {c} IS NULL) AS failures FROM {t}")

    def unique(t, c):
        parts.append(f"SELECT '{t}', '{c}', 'unique', COUNT(*) FROM "
                     f"(SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1)")

    def accepted(t, c):
        parts.append(f"SELECT '{t}', '{c}', 'accepted_values', "
                     f"COUNT(DISTINCT {c}) FILTER (WHERE {c} NOT IN ({_ACCEPTED[(t, c)]})) FROM {t}")

    def related(t, c, p, pc):
        parts.append(f"SELECT '{t}', '{c}', 'relationships', COUNT(*) FROM {t} WHERE {c} IS NOT NULL "
                     f"AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)")

    not_null("app_user", "id")
    not_null("app_user", "user_id")
    unique("app_user", "user_id")
    related("app_user", "credit_card_id", "credit_card", "id")
    related("app_user", "subscription_id", "subscriptions", "id")
    accepted("app_user", "gender")
    for t in ("subscription_details", "subscriptions", "credit_card", "bank", "stripe"):
        not_null(t, "id")
        unique(t, "id")
        related(t, "user_id", "app_user", "user_id")
    for c in ("plan", "status", "payment_method", "subscription_term", "payment_term"):
        accepted("subscriptions", c)
    accepted("credit_card", "credit_card_type")
    accepted("stripe", "token")
    related("stripe", "valid_card", "credit_card", "credit_card_number")
    for t, c in (("dim_address", "address_id"), ("dim_bank", "bank_id"), ("dim_credit_card", "credit_card_id"),
                 ("dim_date", "date_id"), ("dim_stripe", "stripe_id"), ("dim_subscription", "subscription_id"),
                 ("fact_transactions", "transaction_id"), ("dim_user", "user_id")):
        not_null(t, c)
        unique(t, c)
    built = FACT_CTE + f""",
dim_address AS ({DIM_ADDRESS_SQL.split(STG_USER_CTE, 1)[1]}),
dim_bank AS ({DIM_BANK_SQL}),
dim_credit_card AS ({DIM_CREDIT_CARD_SQL}),
dim_date AS ({DIM_DATE_SQL.split(STG_USER_CTE, 1)[1]}),
dim_stripe AS ({DIM_STRIPE_SQL}),
dim_subscription AS ({DIM_SUBSCRIPTION_SQL}),
dim_user AS ({DIM_USER_SQL.split(STG_USER_CTE, 1)[1]}),
checks AS ({chr(10).join(p if i == 0 else 'UNION ALL ' + p for i, p in enumerate(parts))})"""
    return "WITH " + built + "\nSELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM checks"


RUN_CHECKS_SQL = _suite_sql()

PUBLISH_MARTS_SQL = NET_REVENUE_BY_PLAN_SQL

REFRESH_WAREHOUSE_SQL = "WITH " + TWP_CTE + """
SELECT 'stg_bank' AS table_name, COUNT(*) AS row_count FROM bank
UNION ALL SELECT 'stg_credit_card', COUNT(*) FROM credit_card
UNION ALL SELECT 'stg_stripe', COUNT(*) FROM stripe
UNION ALL SELECT 'stg_subscription', COUNT(*) FROM subscriptions
UNION ALL SELECT 'stg_subscription_details', COUNT(*) FROM subscription_details
UNION ALL SELECT 'stg_user', COUNT(*) FROM stg_user
UNION ALL SELECT 'dim_bank', COUNT(*) FROM bank
UNION ALL SELECT 'dim_credit_card', COUNT(*) FROM credit_card
UNION ALL SELECT 'dim_stripe', COUNT(*) FROM stripe
UNION ALL SELECT 'dim_subscription', COUNT(*) FROM subscriptions
UNION ALL SELECT 'dim_user', COUNT(*) FROM stg_user
UNION ALL SELECT 'dim_address', COUNT(*) FROM stg_user
UNION ALL SELECT 'dim_date', COUNT(*) FROM (SELECT DISTINCT dt_timestamp FROM stg_user)
UNION ALL SELECT 'fact_transactions', COUNT(*) FROM fact_transactions
UNION ALL SELECT 'net_revenue_by_plan', COUNT(*) FROM (SELECT plan FROM transactions_with_plan GROUP BY plan)
UNION ALL SELECT 'avg_discount_by_plan', COUNT(*) FROM (SELECT plan FROM transactions_with_plan GROUP BY plan)"""


# Each charge is joined to all versions loaded before it, then the newest is picked.
AT_CHARGE_TIME_CTE = """
charges AS (SELECT *, row_number() OVER () AS charge FROM (SELECT DISTINCT * FROM charge_log)),
subscribed AS (
    SELECT charge, s.id AS subscription_id, plan, status, subscription_term
    FROM charges JOIN subscriptions s ON s.user_id = charges.user_id
         AND epoch(try_strptime(s.dt_current_timestamp, '%Y-%m-%d %H:%M:%S')) <= epoch(charged_at)
    QUALIFY row_number() OVER (PARTITION BY charge ORDER BY s.dt_current_timestamp DESC, s.id DESC NULLS LAST,
        plan DESC NULLS LAST, status DESC NULLS LAST, subscription_term DESC NULLS LAST) = 1
),
lived AS (
    SELECT charge, city, country
    FROM charges JOIN app_user u ON u.user_id = charges.user_id AND u.dt_current_timestamp <= epoch(charged_at)
    QUALIFY row_number() OVER (PARTITION BY charge ORDER BY u.dt_current_timestamp DESC, u.id DESC NULLS LAST,
        city DESC NULLS LAST, country DESC NULLS LAST) = 1
),
transactions AS (
    SELECT id AS transaction_id, user_id, charged_at, revenue - discount_amount AS net_revenue, subscription_id,
           plan, status, subscription_term, city, country
    FROM charges LEFT JOIN subscribed USING (charge) LEFT JOIN lived USING (charge)
)"""

TRANSACTIONS_AT_CHARGE_TIME_SQL = f"WITH {AT_CHARGE_TIME_CTE} SELECT * FROM transactions"

MONTHLY_RECURRING_REVENUE_SQL = f"""
WITH {AT_CHARGE_TIME_CTE},
terms (subscription_term, months) AS (VALUES ('Weekly', 1), ('Monthly', 1), ('Yearly', 12), ('Quinquennal', 60)),
shares AS (
    SELECT plan, user_id, net_revenue / months AS share,
           CAST(date_trunc('month', charged_at) + to_months(CAST(unnest(range(months)) AS INTEGER)) AS DATE) AS month
    FROM transactions JOIN terms USING (subscription_term) WHERE net_revenue IS NOT NULL
)
SELECT plan, month, sum(share) AS recurring_revenue, count(DISTINCT user_id) AS subscribers
FROM shares WHERE month <= (SELECT max(charged_at) FROM charge_log) GROUP BY plan, month"""

CHARGE_ANOMALIES_SQL = """
WITH charges AS (SELECT DISTINCT * FROM charge_log WHERE user_id IS NOT NULL AND charged_at IS NOT NULL),
history AS (
    SELECT *, count(revenue) OVER earlier AS n, avg(revenue) OVER earlier AS mean, stddev_samp(revenue) OVER earlier AS deviation,
           count(discount_amount) OVER earlier AS discount_n, avg(discount_amount) OVER earlier AS discount_mean,
           stddev_samp(discount_amount) OVER earlier AS discount_deviation
    FROM charges WINDOW earlier AS (PARTITION BY user_id ORDER BY epoch_us(charged_at)
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
scored AS (
    SELECT id AS transaction_id, user_id, charged_at, revenue, discount_amount,
           CASE WHEN n >= 5 THEN (revenue - mean) / greatest(deviation, 1) END AS revenue_z,
           CASE WHEN discount_n >= 5 THEN (discount_amount - discount_mean) / greatest(discount_deviation, 1) END AS discount_z
    FROM history
)
SELECT * FROM scored WHERE abs(revenue_z) > 4 OR abs(discount_z) > 4"""

RETENTION_BY_COHORT_SQL = """
WITH active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', charged_at) AS DATE) AS month
    FROM charge_log WHERE user_id IS NOT NULL AND charged_at IS NOT NULL
),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY cohort_month),
grid AS (
    SELECT *, CAST(unnest(range(CAST(datediff('month', cohort_month, (SELECT max(month) FROM active)) AS BIGINT) + 1)) AS INTEGER)
              AS months_since
    FROM sizes
),
returned AS (
    SELECT cohort_month, datediff('month', cohort_month, month) AS months_since, count(*) AS active_users
    FROM cohorts JOIN active USING (user_id) GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_users, coalesce(active_users, 0) AS active_users,
       coalesce(active_users, 0) / cohort_users AS retention
FROM grid LEFT JOIN returned USING (cohort_month, months_since)"""

CHARGE_LEDGER_SQL = """
WITH details AS (
    SELECT id, user_id, revenue, discount_amount, quantity, rating, true AS found FROM subscription_details
    QUALIFY row_number() OVER (PARTITION BY id, user_id, revenue, discount_amount
        ORDER BY synced_at DESC NULLS LAST, quantity DESC NULLS LAST, rating DESC NULLS LAST) = 1
),
logged AS (
    SELECT id, user_id, revenue, discount_amount, charged_at, true AS found FROM charge_log
    QUALIFY row_number() OVER (PARTITION BY id, user_id, revenue, discount_amount
        ORDER BY synced_at DESC NULLS LAST, charged_at DESC NULLS LAST) = 1
),
keys AS (
    SELECT id, user_id, revenue, discount_amount FROM details
    UNION SELECT id, user_id, revenue, discount_amount FROM logged
)
SELECT k.id AS transaction_id, k.user_id, k.revenue, k.discount_amount, quantity, rating, charged_at,
       d.found IS NOT NULL AS in_details, l.found IS NOT NULL AS in_log
FROM keys k
LEFT JOIN details d ON d.id = k.id AND d.user_id IS NOT DISTINCT FROM k.user_id
     AND d.revenue IS NOT DISTINCT FROM k.revenue AND d.discount_amount IS NOT DISTINCT FROM k.discount_amount
LEFT JOIN logged l ON l.id = k.id AND l.user_id IS NOT DISTINCT FROM k.user_id
     AND l.revenue IS NOT DISTINCT FROM k.revenue AND l.discount_amount IS NOT DISTINCT FROM k.discount_amount"""


# Each day from scratch: the user's totals by then, times the combinations and subscription pairs by then.
MART_HISTORY_SQL = """
WITH arrivals AS (
    SELECT 'bank' AS t, user_id, CAST(synced_at AT TIME ZONE 'UTC' AS DATE) AS day FROM bank
    UNION ALL SELECT 'card', user_id, CAST(synced_at AT TIME ZONE 'UTC' AS DATE) FROM credit_card
    UNION ALL SELECT 'token', user_id, CAST(synced_at AT TIME ZONE 'UTC' AS DATE) FROM stripe
    UNION ALL SELECT 'subscription', user_id, CAST(synced_at AT TIME ZONE 'UTC' AS DATE) FROM subscriptions
    UNION ALL SELECT 'charge', user_id, CAST(synced_at AT TIME ZONE 'UTC' AS DATE) FROM subscription_details
    UNION ALL SELECT 'profile', user_id, CAST(synced_at AT TIME ZONE 'UTC' AS DATE) FROM app_user
),
days AS (SELECT DISTINCT day AS as_of_day FROM arrivals),
copies AS (
    SELECT as_of_day, user_id, greatest(count(*) FILTER (t = 'bank'), 1) * greatest(count(*) FILTER (t = 'card'), 1)
           * greatest(count(*) FILTER (t = 'token'), 1) AS copies
    FROM days JOIN arrivals ON day <= as_of_day GROUP BY ALL
),
charges AS (
    SELECT as_of_day, user_id, sum(CAST(round(revenue - discount_amount, 2) AS DECIMAL(18,2))) AS net,
           sum(CAST(round(discount_amount, 2) AS DECIMAL(18,2))) AS discount, count(discount_amount) AS discounts
    FROM days JOIN subscription_details ON CAST(synced_at AT TIME ZONE 'UTC' AS DATE) <= as_of_day GROUP BY ALL
),
plans AS (
    SELECT s.user_id, d.plan, CAST(greatest(s.synced_at, d.synced_at) AT TIME ZONE 'UTC' AS DATE) AS day
    FROM subscriptions s JOIN subscriptions d ON s.id = d.id
)
SELECT as_of_day, plan, CAST(sum(net * copies) AS DOUBLE) AS total_net_revenue,
       CAST(sum(discount * copies) AS DOUBLE) / nullif(sum(discounts * copies), 0) AS avg_discount_amount
FROM charges JOIN copies USING (as_of_day, user_id) JOIN plans USING (user_id) WHERE day <= as_of_day
GROUP BY as_of_day, plan"""
