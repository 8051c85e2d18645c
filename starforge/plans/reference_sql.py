"""Reference SQL for the warehouse jobs, written independently of the DataFrame code.

Each constant is a DuckDB query over the delivered tables registered as views
under their own names (``raw_customers``, ``raw_sales``, ...). The test suite
runs them next to the Spark jobs and compares the results row for row. Where
the Spark job uses a closed form, the SQL states the definition directly: the
type 2 history is replayed date by date in a recursive query.
"""

from __future__ import annotations


def _clean(c: str) -> str:
    return f"CASE WHEN trim({c}, ' ') <> '' THEN trim({c}, ' ') END"


def _date(c: str) -> str:
    t = _clean(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({t} AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN "
        f"try_cast(substr({t}, 7, 4) || '-' || substr({t}, 4, 2) || '-' || substr({t}, 1, 2) AS DATE) END"
    )


def _money(c: str) -> str:
    t = _clean(c)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+([.][0-9]{{1,2}})?') THEN try_cast({t} AS DECIMAL(18,2)) END"


def _long(c: str) -> str:
    t = _clean(c)
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN try_cast({t} AS BIGINT) END"


def _month(c: str) -> str:
    return f"CAST(date_trunc('month', {c}) AS DATE)"


def _utc(c: str) -> str:
    return f"({c} AT TIME ZONE 'UTC')"


def _survivor(table: str, key: str, cols: list[str], order: str) -> str:
    return (
        f"SELECT {', '.join(cols)} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
        f"FROM {table} WHERE {key} IS NOT NULL) WHERE rn = 1"
    )


_CUSTOMER_COLS = ["customer_id", "customer_name", "email", "city", "state", "signup_date"]

_SILVER_CUSTOMERS = _survivor(
    f"(SELECT {_clean('customer_id')} AS customer_id, {_clean('customer_name')} AS customer_name, "
    f"{_clean('email')} AS email, {_clean('city')} AS city, {_clean('state')} AS state, "
    f"{_date('signup_date')} AS signup_date FROM raw_customers)",
    "customer_id",
    _CUSTOMER_COLS,
    "customer_name ASC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, "
    "signup_date ASC NULLS LAST",
)

_SILVER_PRODUCTS = _survivor(
    f"(SELECT {_clean('product_id')} AS product_id, {_clean('product_name')} AS product_name, "
    f"{_clean('category')} AS category, {_money('price')} AS price FROM raw_products)",
    "product_id",
    ["product_id", "product_name", "category", "price"],
    "product_name ASC NULLS LAST, category ASC NULLS LAST, price ASC NULLS LAST",
)

_SILVER_STORES = _survivor(
    f"(SELECT {_clean('store_id')} AS store_id, {_clean('store_name')} AS store_name, "
    f"{_clean('city')} AS city, {_clean('state')} AS state FROM raw_stores)",
    "store_id",
    ["store_id", "store_name", "city", "state"],
    "store_name ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST",
)

_TYPED_SALES = (
    f"SELECT sale_id, {_date('sale_date')} AS sale_date, {_clean('customer_id')} AS customer_id, "
    f"{_clean('product_id')} AS product_id, {_clean('store_id')} AS store_id, {_long('quantity')} AS quantity, "
    f"{_money('unit_price')} AS unit_price, loaded_at FROM raw_sales"
)

_SILVER_SALES = (
    "SELECT sale_id, sale_date, customer_id, product_id, store_id, quantity, unit_price, "
    "try_cast(quantity * unit_price AS DECIMAL(18,2)) AS sales_amount, loaded_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC, sale_date ASC NULLS LAST, "
    "customer_id ASC NULLS LAST, product_id ASC NULLS LAST, store_id ASC NULLS LAST, quantity ASC NULLS LAST, "
    "unit_price ASC NULLS LAST) AS rn FROM (" + _TYPED_SALES + ") "
    "WHERE sale_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL"
    ") WHERE rn = 1"
)

SILVER_CUSTOMERS = _SILVER_CUSTOMERS
SILVER_PRODUCTS = _SILVER_PRODUCTS
SILVER_STORES = _SILVER_STORES
SILVER_SALES = _SILVER_SALES

DEDUP_ROWS = "SELECT DISTINCT * FROM raw_customers"

DEDUP_KEYS = (
    "SELECT customer_id, customer_name, email, city, state, signup_date FROM ("
    "SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name ASC NULLS LAST, "
    "email ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, signup_date ASC NULLS LAST) AS rn "
    "FROM raw_customers) WHERE rn = 1"
)

DATE_TEXT_PARSING = (
    "SELECT raw_text, " + _date("raw_text") + " AS parsed FROM ("
    "SELECT signup_date AS raw_text FROM raw_customers UNION SELECT sale_date FROM raw_sales) "
    "WHERE raw_text IS NOT NULL"
)

_DIM_CUSTOMER_INITIAL = (
    "SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_sk, customer_id, customer_name, "
    "email, city, state, signup_date AS effective_date, DATE '9999-12-31' AS expiry_date, TRUE AS is_current "
    f"FROM ({_SILVER_CUSTOMERS})"
)
DIM_CUSTOMER_INITIAL = _DIM_CUSTOMER_INITIAL

DIM_PRODUCT = (
    "SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_sk, product_id, product_name, "
    f"category, price FROM ({_SILVER_PRODUCTS})"
)

DIM_STORE = (
    "SELECT CAST(row_number() OVER (ORDER BY store_id) AS BIGINT) AS store_sk, store_id, store_name, city, state "
    f"FROM ({_SILVER_STORES})"
)

SURROGATE_KEYS = (
    "SELECT product_id, CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_sk "
    f"FROM ({_SILVER_PRODUCTS}) WHERE NOT suffix(product_id, '7')"
)

# Counted changes: trimmed, keyed, latest received row per (customer, date).
def _counted(changes: str) -> str:
    return (
        "SELECT customer_id, change_date, city, state FROM ("
        f"SELECT {_clean('customer_id')} AS customer_id, {_clean('city')} AS city, {_clean('state')} AS state, "
        "change_date, received_at, row_number() OVER (PARTITION BY " + _clean("customer_id") + ", change_date "
        "ORDER BY received_at DESC, " + _clean("city") + " ASC NULLS LAST, " + _clean("state") + " ASC NULLS LAST) AS rn "
        f"FROM {changes}) WHERE rn = 1 AND customer_id IS NOT NULL"
    )


def _replay(dim: str, changes: str = "customer_changes") -> str:
    """Changes judged date by date against the state left by earlier dates (recursive)."""
    return f"""
    WITH RECURSIVE
    dim AS ({dim}),
    counted AS ({_counted(changes)}),
    dates AS (SELECT change_date, row_number() OVER (ORDER BY change_date) AS i
              FROM (SELECT DISTINCT change_date FROM counted)),
    cur AS (SELECT customer_id, city, state, effective_date FROM dim WHERE is_current),
    walk(i, customer_id, city, state, eff, status) AS (
        SELECT 0, customer_id, city, state, effective_date, CAST(NULL AS VARCHAR) FROM cur
        UNION ALL
        SELECT w.i + 1, w.customer_id,
               CASE WHEN c.customer_id IS NOT NULL AND NOT (c.city IS NOT DISTINCT FROM w.city
                         AND c.state IS NOT DISTINCT FROM w.state)
                         AND NOT (w.eff IS NOT NULL AND c.change_date < w.eff) THEN c.city ELSE w.city END,
               CASE WHEN c.customer_id IS NOT NULL AND NOT (c.city IS NOT DISTINCT FROM w.city
                         AND c.state IS NOT DISTINCT FROM w.state)
                         AND NOT (w.eff IS NOT NULL AND c.change_date < w.eff) THEN c.state ELSE w.state END,
               CASE WHEN c.customer_id IS NOT NULL AND NOT (c.city IS NOT DISTINCT FROM w.city
                         AND c.state IS NOT DISTINCT FROM w.state)
                         AND NOT (w.eff IS NOT NULL AND c.change_date < w.eff) THEN c.change_date ELSE w.eff END,
               CASE WHEN c.customer_id IS NULL THEN NULL
                    WHEN c.city IS NOT DISTINCT FROM w.city AND c.state IS NOT DISTINCT FROM w.state THEN 'unchanged'
                    WHEN w.eff IS NOT NULL AND c.change_date < w.eff THEN 'backdated'
                    ELSE 'changed' END
        FROM walk w JOIN dates d ON d.i = w.i + 1
        LEFT JOIN counted c ON c.customer_id = w.customer_id AND c.change_date = d.change_date
    ),
    judged AS (
        SELECT w.customer_id, d.change_date, w.status FROM walk w JOIN dates d ON d.i = w.i WHERE w.status IS NOT NULL
        UNION ALL
        SELECT c.customer_id, c.change_date, 'not_found' FROM counted c
        WHERE c.customer_id NOT IN (SELECT customer_id FROM cur)
    ),
    changed AS (
        SELECT c.customer_id, c.change_date, c.city, c.state,
               (SELECT max(customer_sk) FROM dim) + row_number() OVER (ORDER BY c.change_date, c.customer_id) AS sk,
               lead(c.change_date) OVER (PARTITION BY c.customer_id ORDER BY c.change_date) AS next_change
        FROM counted c JOIN judged j ON j.customer_id = c.customer_id AND j.change_date = c.change_date
        WHERE j.status = 'changed'
    ),
    first_change AS (SELECT customer_id, min(change_date) AS first_date FROM changed GROUP BY customer_id),
    applied AS (
        SELECT d.customer_sk, d.customer_id, d.customer_name, d.email, d.city, d.state, d.effective_date,
               CASE WHEN d.is_current AND f.first_date IS NOT NULL THEN f.first_date ELSE d.expiry_date END AS expiry_date,
               d.is_current AND f.first_date IS NULL AS is_current
        FROM dim d LEFT JOIN first_change f ON f.customer_id = d.customer_id
        UNION ALL
        SELECT CAST(c.sk AS BIGINT), c.customer_id, d.customer_name, d.email, c.city, c.state, c.change_date,
               coalesce(c.next_change, DATE '9999-12-31'), c.next_change IS NULL
        FROM changed c JOIN dim d ON d.customer_id = c.customer_id AND d.is_current
    )
    """


SCD2_CHANGE_STATUS = _replay(_DIM_CUSTOMER_INITIAL) + "SELECT customer_id, change_date, status FROM judged"
SCD2_APPLY_CHANGES = _replay(_DIM_CUSTOMER_INITIAL) + "SELECT * FROM applied"
# A replay of the same feed on the updated dimension changes nothing.
SCD2_REPLAY_IDEMPOTENT = _replay(SCD2_APPLY_CHANGES) + "SELECT * FROM applied"
SCD2_CURRENT_ROWS = f"SELECT * FROM ({SCD2_APPLY_CHANGES}) WHERE is_current"
SCD2_LATEST_ROWS = (
    "SELECT customer_sk, customer_id, customer_name, email, city, state, effective_date, expiry_date, is_current "
    "FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk DESC) AS rn "
    f"FROM ({SCD2_APPLY_CHANGES})) WHERE rn = 1"
)
SCD2_CUSTOMER_HISTORY = (
    "SELECT customer_sk, customer_id, customer_name, city, state, effective_date, expiry_date, is_current "
    f"FROM ({SCD2_APPLY_CHANGES}) WHERE customer_id IN (SELECT customer_id FROM ({SCD2_APPLY_CHANGES}) "
    "GROUP BY customer_id HAVING count(*) >= 2) ORDER BY customer_id, customer_sk"
)
CUSTOMER_AS_OF_DATE = (
    "WITH v AS (" + SCD2_APPLY_CHANGES + "), "
    "f AS (SELECT *, CASE WHEN customer_sk = min(customer_sk) OVER (PARTITION BY customer_id) "
    "THEN DATE '0001-01-01' ELSE effective_date END AS valid_from FROM v) "
    "SELECT customer_id, customer_sk, city, state FROM f "
    "WHERE valid_from <= DATE '2025-06-30' AND DATE '2025-06-30' < expiry_date"
)
# Both feeds judged together; versions that the early feed had begun keep their keys.
SCD2_LATE_CHANGES = f"""
WITH d1 AS (SELECT *, customer_sk = min(customer_sk) OVER (PARTITION BY customer_id) AS first FROM ({SCD2_APPLY_CHANGES})),
whole AS (SELECT *, customer_sk = min(customer_sk) OVER (PARTITION BY customer_id) AS first FROM (
    {_replay(_DIM_CUSTOMER_INITIAL, "(SELECT * FROM customer_changes UNION ALL SELECT * FROM late_changes)")}
    SELECT * FROM applied)),
kept AS (SELECT w.* EXCLUDE (customer_sk, first), d1.customer_sk FROM whole w LEFT JOIN d1 ON d1.customer_id = w.customer_id
         AND d1.first = w.first AND (w.first OR d1.effective_date = w.effective_date))
SELECT CAST(coalesce(customer_sk, (SELECT max(customer_sk) FROM d1)
            + row_number() OVER (PARTITION BY customer_sk IS NULL ORDER BY effective_date, customer_id)) AS BIGINT) AS customer_sk,
       customer_id, customer_name, email, city, state, effective_date, expiry_date, is_current
FROM kept
"""
SCD2_INTEGRITY_CHECK = (
    "WITH d AS (" + SCD2_APPLY_CHANGES + "), "
    "c AS (SELECT 'not_one_current' AS check_name, count(*) AS violations FROM "
    "(SELECT customer_id FROM d GROUP BY customer_id HAVING sum(CASE WHEN is_current THEN 1 ELSE 0 END) <> 1) "
    "UNION ALL SELECT 'duplicate_keys', count(*) FROM (SELECT customer_sk FROM d GROUP BY customer_sk HAVING count(*) > 1) "
    "UNION ALL SELECT 'broken_chain', count(DISTINCT customer_id) FROM (SELECT customer_id, effective_date, "
    "lag(expiry_date) OVER (PARTITION BY customer_id ORDER BY customer_sk) AS prev FROM d) "
    "WHERE prev IS NOT NULL AND effective_date IS DISTINCT FROM prev "
    "UNION ALL SELECT 'bad_expiry', count(DISTINCT customer_id) FROM d WHERE (is_current AND expiry_date <> DATE "
    "'9999-12-31') OR (NOT is_current AND expiry_date = DATE '9999-12-31')) "
    "SELECT check_name, CAST(violations AS BIGINT) AS violations FROM c"
)

DIM_CUSTOMER_NEW_KEYS = (
    "WITH s AS (" + _SILVER_CUSTOMERS + "), "
    "d0 AS (SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_sk, customer_id, "
    "customer_name, email, city, state, signup_date AS effective_date, DATE '9999-12-31' AS expiry_date, "
    "TRUE AS is_current FROM s WHERE signup_date < DATE '2025-01-01') "
    "SELECT * FROM d0 UNION ALL "
    "SELECT CAST((SELECT coalesce(max(customer_sk), 0) FROM d0) + row_number() OVER (ORDER BY customer_id) AS BIGINT), "
    "customer_id, customer_name, email, city, state, signup_date, DATE '9999-12-31', TRUE "
    "FROM s WHERE customer_id NOT IN (SELECT customer_id FROM d0)"
)


def _fact(
    dim_customer: str, versioned: bool, dim_product: str = DIM_PRODUCT, dim_store: str = DIM_STORE
) -> str:
    if versioned:
        cond = (
            "c.customer_id = s.customer_id AND ((s.sale_date IS NULL AND c.is_current) OR (s.sale_date IS NOT NULL "
            "AND c.valid_from <= s.sale_date AND s.sale_date < c.expiry_date))"
        )
    else:
        cond = "c.customer_id = s.customer_id"
    return (
        "WITH s AS (" + _SILVER_SALES + "), "
        "c AS (SELECT *, CASE WHEN customer_sk = min(customer_sk) OVER (PARTITION BY customer_id) THEN DATE '0001-01-01' "
        "ELSE effective_date END AS valid_from FROM (" + dim_customer + ")), "
        "p AS (" + dim_product + "), st AS (" + dim_store + ") "
        "SELECT s.sale_id, s.sale_date, c.customer_sk, p.product_sk, st.store_sk, s.quantity, s.unit_price, "
        "s.sales_amount, c.customer_id AS c_id, c.customer_name, c.city AS customer_city, c.state AS customer_state, "
        "p.product_id AS p_id, p.product_name, p.category, st.store_id AS st_id, st.store_name, st.city AS store_city, "
        "st.state AS store_state "
        "FROM s LEFT JOIN c ON " + cond + " LEFT JOIN p ON p.product_id = s.product_id "
        "LEFT JOIN st ON st.store_id = s.store_id"
    )


_FACT_COLS = "sale_id, sale_date, customer_sk, product_sk, store_sk, quantity, unit_price, sales_amount"
FACT_SALES = f"SELECT {_FACT_COLS} FROM ({_fact(_DIM_CUSTOMER_INITIAL, versioned=False)})"
FACT_SALES_VERSIONED = f"SELECT {_FACT_COLS} FROM ({_fact(SCD2_APPLY_CHANGES, versioned=True)})"
WAREHOUSE_LATE_CHANGES = f"SELECT {_FACT_COLS} FROM ({_fact(SCD2_LATE_CHANGES, versioned=True)})"
SALES_SUMMARY_VIEW = (
    "SELECT sale_id, sale_date, c_id AS customer_id, customer_name, customer_city, customer_state, "
    "p_id AS product_id, product_name, category, st_id AS store_id, store_name, store_city, store_state, "
    f"quantity, unit_price, sales_amount FROM ({_fact(SCD2_APPLY_CHANGES, versioned=True)})"
)

_V = f"({SALES_SUMMARY_VIEW}) v"
_SUM = "CAST(sum(sales_amount) AS DECIMAL(38,2))"
_SUM0 = "CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(38,2))"

KPI_OVERALL = (
    "SELECT CAST(count(*) AS BIGINT) AS total_transactions, CAST(sum(quantity) AS BIGINT) AS total_units_sold, "
    f"{_SUM} AS total_sales, "
    "CASE WHEN count(sales_amount) > 0 THEN CAST(sign(sum(sales_amount)) * ((abs(CAST(sum(sales_amount) * 100 AS "
    "HUGEINT)) * 2 + count(sales_amount)) // (count(sales_amount) * 2)) / 100 AS DECIMAL(38,2)) END "
    "AS average_transaction_value, CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers "
    f"FROM {_V}"
)
KPI_BY_CATEGORY = (
    f"SELECT category, CAST(sum(quantity) AS BIGINT) AS units_sold, {_SUM} AS total_sales FROM {_V} "
    "GROUP BY category ORDER BY total_sales DESC NULLS LAST, category ASC NULLS LAST"
)
KPI_BY_STORE_STATE = (
    f"SELECT store_state, {_SUM} AS total_sales FROM {_V} GROUP BY store_state "
    "ORDER BY total_sales DESC NULLS LAST, store_state ASC NULLS LAST"
)
KPI_TOP_CUSTOMERS = (
    f"SELECT customer_id, customer_name, {_SUM} AS total_sales FROM {_V} GROUP BY customer_id, customer_name "
    "ORDER BY total_sales DESC NULLS LAST, customer_id ASC NULLS LAST, customer_name ASC NULLS LAST LIMIT 10"
)
KPI_BY_CUSTOMER_STATE = (
    f"SELECT customer_state, {_SUM} AS total_sales, CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers "
    f"FROM {_V} GROUP BY customer_state"
)
KPI_MONTHLY_SALES = (
    f"SELECT {_month('sale_date')} AS month, CAST(count(*) AS BIGINT) AS transactions, "
    f"CAST(sum(quantity) AS BIGINT) AS units_sold, {_SUM} AS total_sales FROM {_V} GROUP BY 1"
)
KPI_BY_STORE = (
    "SELECT store_id, store_name, store_state, CAST(count(*) AS BIGINT) AS transactions, "
    f"CAST(sum(quantity) AS BIGINT) AS units_sold, {_SUM} AS total_sales FROM {_V} "
    "GROUP BY store_id, store_name, store_state"
)
KPI_BY_CATEGORY_MONTH = (
    f"SELECT {_month('sale_date')} AS month, category, CAST(sum(quantity) AS BIGINT) AS units_sold, "
    f"{_SUM} AS total_sales FROM {_V} GROUP BY 1, 2"
)
STATE_STORE_ROLLUP = (
    "SELECT CASE grouping(store_state, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'state' ELSE 'total' END AS level, "
    f"store_state, store_id, CAST(count(*) AS BIGINT) AS transactions, {_SUM} AS total_sales FROM {_V} "
    "GROUP BY ROLLUP (store_state, store_id)"
)
CUSTOMER_LIFETIME_SUMMARY = (
    "SELECT customer_id, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date, "
    f"CAST(count(*) AS BIGINT) AS transactions, {_SUM} AS total_sales, "
    f"CAST(count(DISTINCT {_month('sale_date')}) AS BIGINT) AS active_months "
    f"FROM {_V} WHERE customer_id IS NOT NULL GROUP BY customer_id"
)
RUNNING_MONTHLY_TOTAL = (
    f"SELECT month, total_sales, CAST(sum(total_sales) OVER (ORDER BY month) AS DECIMAL(38,2)) AS running_total "
    f"FROM (SELECT {_month('sale_date')} AS month, {_SUM0} AS total_sales FROM {_V} "
    "WHERE sale_date IS NOT NULL GROUP BY 1)"
)
CATEGORY_SHARE = (
    "SELECT category, total_sales, CASE WHEN sum(total_sales) OVER () <> 0 THEN CAST(total_sales AS DOUBLE) / "
    "CAST(sum(total_sales) OVER () AS DOUBLE) END AS share "
    f"FROM (SELECT category, {_SUM0} AS total_sales FROM {_V} GROUP BY category)"
)
DISCOUNT_ANALYSIS = (
    "SELECT v.category, CAST(count(*) AS BIGINT) AS sales, "
    "CAST(sum(CASE WHEN v.unit_price IS NOT NULL AND p.price IS NOT NULL AND v.unit_price < p.price THEN 1 ELSE 0 END) "
    "AS BIGINT) AS discounted_sales, CAST(coalesce(sum(CASE WHEN v.unit_price IS NOT NULL AND p.price IS NOT NULL "
    "AND v.unit_price < p.price AND v.quantity IS NOT NULL THEN (p.price - v.unit_price) * v.quantity END), 0) "
    f"AS DECIMAL(38,2)) AS discount_amount FROM {_V} LEFT JOIN ({DIM_PRODUCT}) p ON p.product_id = v.product_id "
    "WHERE v.category IS NOT NULL GROUP BY v.category"
)
LATE_ARRIVAL_REPORT = (
    f"SELECT {_month('sale_date')} AS month, CAST(count(*) AS BIGINT) AS sales, "
    f"CAST(sum(CASE WHEN {_utc('loaded_at')} >= CAST(sale_date + 8 AS TIMESTAMP) THEN 1 ELSE 0 END) AS BIGINT) "
    "AS late_sales, "
    f"CAST(sum(CASE WHEN {_utc('loaded_at')} >= CAST(sale_date + 8 AS TIMESTAMP) THEN sales_amount END) "
    "AS DECIMAL(38,2)) AS late_amount, "
    f"CAST(max(CAST({_utc('loaded_at')} AS DATE) - sale_date) AS INTEGER) AS max_delay_days "
    f"FROM ({_SILVER_SALES}) WHERE sale_date IS NOT NULL GROUP BY 1"
)
NEW_VS_RETURNING_MONTHLY = (
    "WITH r AS (SELECT customer_id, " + _month("sale_date") + " AS month, sales_amount FROM " + _V + " "
    "WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL), "
    "f AS (SELECT customer_id, min(month) AS first_month FROM r GROUP BY customer_id) "
    "SELECT r.month, CAST(count(DISTINCT r.customer_id) AS BIGINT) AS buyers, "
    "CAST(count(DISTINCT CASE WHEN r.month = f.first_month THEN r.customer_id END) AS BIGINT) AS new_buyers, "
    "CAST(count(DISTINCT r.customer_id) - count(DISTINCT CASE WHEN r.month = f.first_month THEN r.customer_id END) "
    "AS BIGINT) AS returning_buyers, "
    "CAST(sum(CASE WHEN r.month = f.first_month THEN r.sales_amount END) AS DECIMAL(38,2)) AS new_buyer_sales "
    "FROM r JOIN f ON f.customer_id = r.customer_id GROUP BY r.month"
)
CATEGORY_YEAR_OVER_YEAR = (
    "WITH y AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, category, " + _SUM0 + " AS total_sales "
    "FROM " + _V + " WHERE sale_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2) "
    "SELECT a.year, a.category, a.total_sales, b.total_sales AS prior_sales, "
    "CASE WHEN b.total_sales IS NOT NULL AND b.total_sales <> 0 THEN CAST(a.total_sales AS DOUBLE) / "
    "CAST(b.total_sales AS DOUBLE) - 1 END AS growth "
    "FROM y a LEFT JOIN y b ON b.category = a.category AND b.year = a.year - 1"
)
STORE_RANK_WITHIN_STATE = (
    "SELECT store_state, store_id, total_sales, "
    "CAST(dense_rank() OVER (PARTITION BY store_state ORDER BY total_sales DESC) AS INTEGER) AS state_rank "
    f"FROM (SELECT store_state, store_id, {_SUM0} AS total_sales FROM {_V} WHERE store_id IS NOT NULL "
    "GROUP BY store_state, store_id)"
)
TOP_PRODUCTS_PER_CATEGORY = (
    "SELECT category, product_id, product_name, rank, total_sales FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST, product_id) "
    f"AS INTEGER) AS rank FROM (SELECT category, product_id, product_name, {_SUM} AS total_sales FROM {_V} "
    "WHERE product_id IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3)) WHERE rank <= 5"
)
SALES_AS_WAS_VS_AS_IS = (
    "WITH v AS (SELECT * FROM " + _V + "), cur AS (SELECT customer_id, city FROM (" + SCD2_APPLY_CHANGES + ") "
    "WHERE is_current), a AS (SELECT customer_city AS city, " + _SUM + " AS as_was_sales FROM v GROUP BY 1), "
    "b AS (SELECT cur.city, CAST(sum(v.sales_amount) AS DECIMAL(38,2)) AS as_is_sales FROM v "
    "LEFT JOIN cur ON cur.customer_id = v.customer_id GROUP BY 1) "
    "SELECT coalesce(a.city, b.city) AS city, a.as_was_sales, b.as_is_sales "
    "FROM a FULL OUTER JOIN b ON a.city IS NOT DISTINCT FROM b.city"
)
ORPHAN_SALES_REPORT = (
    "WITH s AS (" + _SILVER_SALES + "), "
    "c AS (SELECT customer_id FROM (" + _SILVER_CUSTOMERS + ")), p AS (SELECT product_id FROM (" + _SILVER_PRODUCTS
    + ")), st AS (SELECT store_id FROM (" + _SILVER_STORES + ")) "
    "SELECT 'customer' AS role, CAST(count(*) AS BIGINT) AS unmatched_sales, CAST(count(DISTINCT customer_id) AS BIGINT) "
    "AS unmatched_ids, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS unmatched_amount FROM s "
    "WHERE customer_id NOT IN (SELECT customer_id FROM c) "
    "UNION ALL SELECT 'product', count(*), count(DISTINCT product_id), sum(sales_amount) FROM s "
    "WHERE product_id NOT IN (SELECT product_id FROM p) "
    "UNION ALL SELECT 'store', count(*), count(DISTINCT store_id), sum(sales_amount) FROM s "
    "WHERE store_id NOT IN (SELECT store_id FROM st)"
)
HOURLY_LOAD_VOLUME = (
    f"SELECT date_trunc('hour', {_utc('loaded_at')}) AS window_start, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(DISTINCT sale_id) AS BIGINT) AS distinct_sales, "
    f"CAST(sum(CASE WHEN {_date('sale_date')} IS NOT NULL AND CAST({_utc('loaded_at')} AS DATE) - "
    f"{_date('sale_date')} > 7 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows FROM raw_sales GROUP BY 1"
)


def _rejects(table: str, key: str, required: list[str], typed: list[tuple[str, str]]) -> str:
    cases = ["WHEN " + " OR ".join(f"{_clean(c) if c != 'sale_id' else c} IS NULL" for c in required) + " THEN 'null_key'"]
    parse = {"date": _date, "long": _long, "money": _money}
    label = {"date": "bad_date", "long": "bad_quantity", "money": "bad_price"}
    for col, kind in typed:
        cases.append(f"WHEN {_clean(col)} IS NOT NULL AND {parse[kind](col)} IS NULL THEN '{label[kind]}'")
    return (
        f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS raw_key, reason FROM ("
        f"SELECT {key}, CASE {' '.join(cases)} END AS reason FROM {table}) WHERE reason IS NOT NULL"
    )


SILVER_REJECTS = " UNION ALL ".join(
    [
        _rejects("raw_customers", "customer_id", ["customer_id"], [("signup_date", "date")]),
        _rejects("raw_products", "product_id", ["product_id"], [("price", "money")]),
        _rejects("raw_stores", "store_id", ["store_id"], []),
        _rejects(
            "raw_sales",
            "sale_id",
            ["sale_id", "customer_id", "product_id", "store_id"],
            [("sale_date", "date"), ("quantity", "long"), ("unit_price", "money")],
        ),
    ]
)


def _dup_keys(table: str, key: str, cols: list[str], text_key: bool = True) -> str:
    k = _clean(key) if text_key else f"CAST({key} AS VARCHAR)"
    trimmed = ", ".join(f"trim({c}, ' ')" if c not in ("sale_id", "loaded_at") else c for c in cols)
    return (
        f"SELECT '{table}' AS table_name, natural_key, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(DISTINCT row) AS BIGINT) AS versions FROM (SELECT {k} AS natural_key, row({trimmed}) AS row "
        f"FROM {table}) WHERE natural_key IS NOT NULL GROUP BY natural_key HAVING count(*) >= 2"
    )


DUPLICATE_KEY_REPORT = " UNION ALL ".join(
    [
        _dup_keys("raw_customers", "customer_id", _CUSTOMER_COLS),
        _dup_keys("raw_products", "product_id", ["product_id", "product_name", "category", "price"]),
        _dup_keys("raw_stores", "store_id", ["store_id", "store_name", "city", "state"]),
        _dup_keys(
            "raw_sales",
            "sale_id",
            ["sale_id", "sale_date", "customer_id", "product_id", "store_id", "quantity", "unit_price", "loaded_at"],
            text_key=False,
        ),
    ]
)

CHANGE_FEED_VALIDATION = (
    "WITH c AS (SELECT " + _clean("customer_id") + " AS customer_id, " + _clean("city") + " AS city, "
    + _clean("state") + " AS state, change_date, received_at FROM customer_changes), "
    "k AS (SELECT customer_id FROM (" + _SILVER_CUSTOMERS + ")) "
    "SELECT 'null_customer' AS check_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS rows FROM c "
    "UNION ALL SELECT 'unknown_customer', count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN "
    "(SELECT customer_id FROM k)) FROM c "
    "UNION ALL SELECT 'exact_repeat', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM c "
    "GROUP BY customer_id, city, state, change_date, received_at) "
    "UNION ALL SELECT 'conflicting', coalesce(sum(CASE WHEN v >= 2 THEN n ELSE 0 END), 0) FROM ("
    "SELECT count(*) AS n, count(DISTINCT row(city, state)) AS v FROM c GROUP BY customer_id, change_date) "
    "UNION ALL SELECT 'null_city', count(*) FILTER (WHERE city IS NULL) FROM c"
)

SYNTHETIC_SALES = (
    "WITH ids AS (SELECT range AS sale_id FROM range(1, 1000001)), "
    "c AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS pos FROM (" + _SILVER_CUSTOMERS + ")), "
    "p AS (SELECT product_id, price, row_number() OVER (ORDER BY product_id) - 1 AS pos FROM ("
    + _SILVER_PRODUCTS + ")), "
    "s AS (SELECT store_id, row_number() OVER (ORDER BY store_id) - 1 AS pos FROM (" + _SILVER_STORES + ")), "
    "d AS (SELECT sale_id, "
    "('0x' || substr(md5('42:sale_date:' || sale_id), 1, 8))::BIGINT AS dd, "
    "('0x' || substr(md5('42:quantity:' || sale_id), 1, 8))::BIGINT AS dq, "
    "('0x' || substr(md5('42:customer_id:' || sale_id), 1, 8))::BIGINT AS dc, "
    "('0x' || substr(md5('42:product_id:' || sale_id), 1, 8))::BIGINT AS dp, "
    "('0x' || substr(md5('42:store_id:' || sale_id), 1, 8))::BIGINT AS ds FROM ids) "
    "SELECT d.sale_id, CAST(DATE '2026-01-01' + CAST(dd % 251 AS INTEGER) AS DATE) AS sale_date, c.customer_id, "
    "p.product_id, s.store_id, CAST(1 + dq % 5 AS BIGINT) AS quantity, p.price AS unit_price FROM d "
    "JOIN c ON c.pos = d.dc % (SELECT count(*) FROM c) JOIN p ON p.pos = d.dp % (SELECT count(*) FROM p) "
    "JOIN s ON s.pos = d.ds % (SELECT count(*) FROM s)"
)

BRONZE_SNAPSHOT = (
    "SELECT 'raw_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_customers "
    "UNION ALL SELECT 'raw_products', count(*) FROM raw_products "
    "UNION ALL SELECT 'raw_stores', count(*) FROM raw_stores "
    "UNION ALL SELECT 'raw_sales', count(*) FROM raw_sales"
)
RAW_CSV_ROUNDTRIP = "SELECT * FROM raw_customers"
CSV_TO_PARQUET_CONVERSION = "SELECT * FROM raw_sales"
TABLE_OVERWRITE_APPEND = f"SELECT * FROM ({_SILVER_PRODUCTS}) WHERE category IN ('Kitchen', 'Garden')"
GOLD_PARQUET_EXPORT = (
    f"SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({SCD2_APPLY_CHANGES}) "
    f"UNION ALL SELECT 'dim_product', count(*) FROM ({DIM_PRODUCT}) "
    f"UNION ALL SELECT 'dim_store', count(*) FROM ({DIM_STORE}) "
    f"UNION ALL SELECT 'fact_sales', count(*) FROM ({FACT_SALES_VERSIONED})"
)
FACT_SALES_PARTITIONED_WRITE = (
    f"SELECT {_month('sale_date')} AS month, CAST(count(*) AS BIGINT) AS row_count FROM ({FACT_SALES_VERSIONED}) "
    "GROUP BY 1"
)
LAYER_ROW_COUNTS = (
    "SELECT 'bronze' AS layer, 'raw_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_customers "
    "UNION ALL SELECT 'bronze', 'raw_products', count(*) FROM raw_products "
    "UNION ALL SELECT 'bronze', 'raw_stores', count(*) FROM raw_stores "
    "UNION ALL SELECT 'bronze', 'raw_sales', count(*) FROM raw_sales "
    f"UNION ALL SELECT 'silver', 'customers', count(*) FROM ({_SILVER_CUSTOMERS}) "
    f"UNION ALL SELECT 'silver', 'products', count(*) FROM ({_SILVER_PRODUCTS}) "
    f"UNION ALL SELECT 'silver', 'stores', count(*) FROM ({_SILVER_STORES}) "
    f"UNION ALL SELECT 'silver', 'sales', count(*) FROM ({_SILVER_SALES}) "
    f"UNION ALL SELECT 'gold', 'dim_customer', count(*) FROM ({SCD2_APPLY_CHANGES}) "
    f"UNION ALL SELECT 'gold', 'dim_product', count(*) FROM ({DIM_PRODUCT}) "
    f"UNION ALL SELECT 'gold', 'dim_store', count(*) FROM ({DIM_STORE}) "
    f"UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM ({FACT_SALES_VERSIONED})"
)
WAREHOUSE_FULL_REFRESH = LAYER_ROW_COUNTS
WAREHOUSE_INCREMENTAL_RUN = FACT_SALES_VERSIONED
WAREHOUSE_RESTART_AFTER_FAILURE = FACT_SALES_VERSIONED
FACT_SALES_UPSERT = FACT_SALES_VERSIONED

SALES_STREAM_TO_SILVER = _SILVER_SALES
STREAMING_DAILY_SALES_LATE_CUTOFF = (
    f"SELECT sale_date, CAST(count(*) AS BIGINT) AS sales, {_SUM} AS total_sales FROM ({_SILVER_SALES}) "
    f"WHERE sale_date IS NOT NULL AND {_utc('loaded_at')} < CAST(sale_date + 8 AS TIMESTAMP) GROUP BY sale_date"
)
STREAMING_STORE_STATE_TOTALS = (
    f"SELECT st.state AS store_state, CAST(count(*) AS BIGINT) AS transactions, "
    f"CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total_sales FROM ({_SILVER_SALES}) s "
    f"LEFT JOIN ({_SILVER_STORES}) st ON st.store_id = s.store_id GROUP BY 1"
)
LATE_SALES_RESTATEMENT = (
    f"SELECT {_month('sale_date')} AS month, CAST(count(*) AS BIGINT) AS transactions, {_SUM} AS total_sales "
    f"FROM ({_SILVER_SALES}) GROUP BY 1"
)
CHANGE_FEED_STREAM_SCD2 = SCD2_APPLY_CHANGES


def _profile(table: str, columns: list[tuple[str, str, str | None]]) -> str:
    """One profile row per column: (name, type, parse rule or None)."""
    parts = []
    parse = {"date": _date, "long": _long, "money": _money}
    for name, dtype, rule in columns:
        blank = f"count(*) FILTER (WHERE {name} IS NOT NULL AND trim({name}, ' ') = '')" if dtype == "text" else "0"
        invalid = (
            f"count(*) FILTER (WHERE {_clean(name)} IS NOT NULL AND {parse[rule](name)} IS NULL)" if rule else "0"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) - count({name}) AS BIGINT) AS nulls, CAST({blank} AS BIGINT) AS blanks, "
            f"CAST({invalid} AS BIGINT) AS invalid, CAST(count(DISTINCT {name}) AS BIGINT) AS distinct_values "
            f"FROM {table}"
        )
    return " UNION ALL ".join(parts)


DATA_QUALITY_PROFILE = " UNION ALL ".join(
    [
        _profile("raw_customers", [("customer_id", "text", None), ("customer_name", "text", None),
                                   ("email", "text", None), ("city", "text", None), ("state", "text", None),
                                   ("signup_date", "text", "date")]),
        _profile("raw_products", [("product_id", "text", None), ("product_name", "text", None),
                                  ("category", "text", None), ("price", "text", "money")]),
        _profile("raw_stores", [("store_id", "text", None), ("store_name", "text", None), ("city", "text", None),
                                ("state", "text", None)]),
        _profile("raw_sales", [("sale_id", "bigint", None), ("sale_date", "text", "date"),
                               ("customer_id", "text", None), ("product_id", "text", None),
                               ("store_id", "text", None), ("quantity", "text", "long"),
                               ("unit_price", "text", "money"), ("loaded_at", "timestamp", None)]),
        _profile("customer_changes", [("customer_id", "text", None), ("city", "text", None),
                                      ("state", "text", None), ("change_date", "date", None),
                                      ("received_at", "timestamp", None)]),
    ]
)

_INSERTED = _replay(_DIM_CUSTOMER_INITIAL) + """, unknown AS (
        SELECT *, lag(change_date) OVER w AS prev_date, lag(city) OVER w AS prev_city, lag(state) OVER w AS prev_state
        FROM counted WHERE customer_id NOT IN (SELECT customer_id FROM cur)
        WINDOW w AS (PARTITION BY customer_id ORDER BY change_date)
    ),
    events AS (
        SELECT customer_id, change_date, city, state FROM changed
        UNION ALL
        SELECT customer_id, change_date, city, state FROM unknown
        WHERE prev_date IS NULL OR city IS DISTINCT FROM prev_city OR state IS DISTINCT FROM prev_state
    ),
    numbered AS (
        SELECT *, (SELECT max(customer_sk) FROM dim) + row_number() OVER (ORDER BY change_date, customer_id) AS sk,
               lead(change_date) OVER (PARTITION BY customer_id ORDER BY change_date) AS next_change
        FROM events
    )
    """
#: Changes for unknown customers create them; keys follow change date, then id.
SCD2_INSERT_UNKNOWN_CUSTOMERS = _INSERTED + (
    "SELECT * FROM applied WHERE customer_sk <= (SELECT max(customer_sk) FROM dim) UNION ALL "
    "SELECT CAST(n.sk AS BIGINT), n.customer_id, d.customer_name, d.email, n.city, n.state, n.change_date, "
    "coalesce(n.next_change, DATE '9999-12-31'), n.next_change IS NULL "
    "FROM numbered n LEFT JOIN dim d ON d.customer_id = n.customer_id"
)

#: Relies on rows being numbered in the order in which a file stores them.
DELIVERY_ORDER_KEYS = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, id AS natural_key, CAST(row_number() OVER (ORDER BY min(n)) AS BIGINT) AS surrogate_key "
    f"FROM (SELECT {_clean(d + '_id')} AS id, row_number() OVER () AS n FROM raw_{d}s) WHERE id IS NOT NULL GROUP BY id"
    for d in ("customer", "product", "store")
)

CUSTOMER_COHORT_RETENTION = (
    "WITH r AS (SELECT customer_id, " + _month("sale_date") + " AS month, sales_amount FROM " + _V + " "
    "WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL), "
    "f AS (SELECT customer_id, min(month) AS cohort_month FROM r GROUP BY customer_id), "
    "n AS (SELECT cohort_month, count(*) AS cohort_customers FROM f GROUP BY cohort_month) "
    "SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, r.month) AS INTEGER) AS months_since, "
    "any_value(n.cohort_customers) AS cohort_customers, count(DISTINCT r.customer_id) AS active_customers, "
    "CAST(sum(r.sales_amount) AS DECIMAL(38,2)) AS total_sales "
    "FROM r JOIN f ON f.customer_id = r.customer_id JOIN n ON n.cohort_month = f.cohort_month GROUP BY 1, 2"
)

PRODUCTS_BOUGHT_TOGETHER = (
    "WITH b AS (SELECT DISTINCT customer_id, sale_date, product_id FROM " + _V + " "
    "WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND product_id IS NOT NULL), "
    "n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id), "
    "t AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, sale_date FROM b)) "
    "SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets, "
    "CAST(count(*) AS DOUBLE) * any_value(t.n) / (CAST(any_value(p.n) AS DOUBLE) * any_value(q.n)) AS lift "
    "FROM b x JOIN b y ON y.customer_id = x.customer_id AND y.sale_date = x.sale_date AND x.product_id < y.product_id "
    "JOIN n p ON p.product_id = x.product_id JOIN n q ON q.product_id = y.product_id CROSS JOIN t GROUP BY 1, 2"
)

SALES_LOAD_RECONCILIATION = (
    "WITH k AS (" + _SILVER_SALES + "), f AS (" + FACT_SALES + "), "
    "r AS (SELECT *, sale_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR store_id IS NULL AS bad "
    "FROM (" + _TYPED_SALES + ")), "
    f"d AS (SELECT CAST({_utc('r.loaded_at')} AS DATE) AS load_date, count(*) AS received, "
    "count(*) FILTER (r.bad) AS rejected, count(*) FILTER (NOT r.bad AND k.loaded_at > r.loaded_at) AS superseded, "
    "count(*) FILTER (NOT r.bad AND k.loaded_at = r.loaded_at) AS newest "
    "FROM r LEFT JOIN k ON k.sale_id = r.sale_id GROUP BY 1), "
    f"m AS (SELECT CAST({_utc('k.loaded_at')} AS DATE) AS load_date, count(*) AS kept, count(*) FILTER "
    "(f.customer_sk IS NULL OR f.product_sk IS NULL OR f.store_sk IS NULL) AS unmatched, "
    "CAST(sum(k.sales_amount) AS DECIMAL(38,2)) AS amount FROM k JOIN f ON f.sale_id = k.sale_id GROUP BY 1) "
    "SELECT d.load_date, received, rejected, superseded, newest - coalesce(kept, 0), coalesce(kept, 0), "
    "coalesce(unmatched, 0), amount FROM d LEFT JOIN m ON m.load_date = d.load_date"
)

WAREHOUSE_SECOND_RUN_UNCHANGED = (
    f"SELECT *, CAST(0 AS BIGINT) AS added_rows, CAST(0 AS BIGINT) AS removed_rows FROM ({LAYER_ROW_COUNTS})"
)


def _extended(dim: str, first_silver: str, entity: str, sk: str, columns: str) -> str:
    """A dimension and the entities that only the later delivery has, numbered after its highest key."""
    silver = first_silver.replace(f"raw_{entity}s", f"later_{entity}s")
    return (
        f"WITH d AS ({dim}) SELECT * FROM d UNION ALL SELECT CAST((SELECT max({sk}) FROM d) + "
        f"row_number() OVER (ORDER BY {entity}_id) AS BIGINT), {entity}_id, {columns} FROM ({silver}) "
        f"WHERE {entity}_id NOT IN (SELECT {entity}_id FROM d)"
    )


_SECOND_LOAD = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"
_FIRST_CUSTOMERS = (
    _replay(_DIM_CUSTOMER_INITIAL, f"(SELECT * FROM customer_changes WHERE received_at < {_SECOND_LOAD})")
    + "SELECT * FROM applied"
)
_ALL_CUSTOMERS = (
    _replay(
        _extended(_FIRST_CUSTOMERS, _SILVER_CUSTOMERS, "customer", "customer_sk",
                  "customer_name, email, city, state, signup_date, DATE '9999-12-31', TRUE"),
        f"(SELECT * FROM customer_changes WHERE received_at >= {_SECOND_LOAD})",
    )
    + "SELECT * FROM applied"
)
_ALL_PRODUCTS = _extended(DIM_PRODUCT, _SILVER_PRODUCTS, "product", "product_sk", "product_name, category, price")
_ALL_STORES = _extended(DIM_STORE, _SILVER_STORES, "store", "store_sk", "store_name, city, state")
WAREHOUSE_INCREMENTAL_NEW_ENTITIES = (
    f"SELECT {_FACT_COLS} FROM ({_fact(_ALL_CUSTOMERS, True, _ALL_PRODUCTS, _ALL_STORES)})"
)

BUYERS_BY_PERIOD = f"""
WITH b AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS m FROM {_V}
           WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
m AS (SELECT DISTINCT m FROM b)
SELECT a.m AS first_month, z.m AS last_month, count(DISTINCT customer_id) AS buyers
FROM m a JOIN m z ON a.m <= z.m JOIN b ON b.m BETWEEN a.m AND z.m GROUP BY ALL
"""
# Silver sales once per month's end, each from the rows loaded before it.
MONTHLY_SALES_VINTAGES = f"""
WITH k AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(loaded_at)), max(loaded_at), INTERVAL 1 MONTH)) AS DATE)
           AS known_month FROM raw_sales),
s AS (SELECT known_month, t.*, row_number() OVER (PARTITION BY known_month, sale_id ORDER BY loaded_at DESC, sale_date NULLS LAST, customer_id,
      product_id, store_id, quantity NULLS LAST, unit_price NULLS LAST) AS rn
      FROM ({_TYPED_SALES}) t JOIN k ON t.loaded_at < known_month + INTERVAL 1 MONTH
      WHERE sale_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL)
SELECT known_month, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, count(*) AS transactions,
       CAST(sum(try_cast(quantity * unit_price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_sales
FROM s WHERE rn = 1 AND sale_date IS NOT NULL GROUP BY ALL
"""
WHOLESALE_WAREHOUSE = """
WITH c AS (SELECT *, row_number() OVER (ORDER BY c_custkey) AS sk FROM customer),
p AS (SELECT *, row_number() OVER (ORDER BY p_partkey) AS sk FROM part),
s AS (SELECT *, row_number() OVER (ORDER BY s_suppkey) AS sk FROM supplier),
l AS (SELECT DISTINCT * FROM lineitem WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL)
SELECT l_orderkey, l_linenumber, CAST(o_orderdate AS DATE), c.sk, nullif(trim(c_name, ' '), ''), nullif(trim(cn.n_name, ' '), ''),
       nullif(trim(r_name, ' '), ''), p.sk, nullif(trim(p_name, ' '), ''), s.sk, nullif(trim(s_name, ' '), ''),
       nullif(trim(sn.n_name, ' '), ''), l_quantity, l_extendedprice * (1 - l_discount)
FROM l LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN c ON c_custkey = o_custkey LEFT JOIN p ON p_partkey = l_partkey
LEFT JOIN s ON s_suppkey = l_suppkey LEFT JOIN nation cn ON cn.n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = cn.n_regionkey LEFT JOIN nation sn ON sn.n_nationkey = s_nationkey
"""
