"""DuckDB SQL stating what each close query returns, over the input tables as views of their names.

These statements are an independent second implementation used to check the
Spark jobs: they start from the raw tables and follow the business rules in
plain SQL.  Shared steps are common table expressions composed below.
"""

from __future__ import annotations

from closekit import config

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in config.NULL_TOKENS)
# Python's str.strip() white space, as an RE2 class.
_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda w: upper(w[1]) || lower(w[2:])), '')")


def _norm_account(expr: str) -> str:
    return f"replace({_title(_strip(expr))}, 'Cogs', 'COGS')"


def _nulled(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END AS {col}"


_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

LEDGER_CTES = f"""
raw AS (
  SELECT line_id, {_nulled('document_no')}, {_nulled('posting_date')}, {_nulled('cost_center')},
         {_nulled('account_name')}, {_nulled('amount_vnd')}, {_nulled('memo')}, extracted_at
  FROM gl_lines
),
dedup AS (
  SELECT min(line_id) AS line_id, document_no, posting_date, cost_center, account_name, amount_vnd, memo,
         arg_min(extracted_at, line_id) AS extracted_at
  FROM raw GROUP BY document_no, posting_date, cost_center, account_name, amount_vnd, memo
),
parsed AS (
  SELECT *, TRY_CAST(replace(amount_vnd, ',', '') AS DECIMAL(20,2)) AS amount,
         CAST(COALESCE(TRY_STRPTIME(posting_date, '%Y-%m-%d'), TRY_STRPTIME(posting_date, '%d/%m/%Y'),
                       TRY_STRPTIME(posting_date, '%d-%b-%Y')) AS DATE) AS posting_day,
         {_strip("COALESCE(cost_center, '')")} AS cc_stripped
  FROM dedup
),
clean AS (
  SELECT line_id, document_no, posting_day, strftime(posting_day, '%Y-%m') AS period,
         CASE WHEN cc_stripped = '' THEN 'UNASSIGNED' ELSE regexp_replace(cc_stripped, '^ST-(\\d)$', 'ST-0\\1') END
           AS cost_center,
         {_norm_account('account_name')} AS account, amount, memo
  FROM parsed
),
chart_rows AS (
  SELECT DISTINCT {_norm_account('account_name')} AS account, pnl_group, sub_group, pnl_order FROM coa_accounts
),
chart AS (
  SELECT account, any_value(pnl_group) AS pnl_group, any_value(sub_group) AS sub_group,
         any_value(pnl_order) AS pnl_order
  FROM chart_rows GROUP BY account
),
actual AS (
  SELECT c.line_id, c.period, c.cost_center, c.account,
         CASE WHEN ch.pnl_group IS NULL OR trim(ch.pnl_group) = '' THEN 'UNMAPPED' ELSE ch.pnl_group END AS pnl_group,
         CAST(CASE WHEN ch.pnl_group = 'Revenue' THEN -c.amount ELSE c.amount END AS DECIMAL(20,2)) AS amount,
         'Actual' AS scenario, c.document_no, c.memo
  FROM clean c LEFT JOIN chart ch ON c.account = ch.account
)"""

BUDGET_CTES = f"""
budget_long AS (
  SELECT * FROM budget_wide
  UNPIVOT INCLUDE NULLS (budget_amount FOR label IN (COLUMNS(* EXCLUDE (cost_center, account_name))))
),
budget_cells AS (
  SELECT cost_center, account_name, CAST(budget_amount AS DECIMAL(20,2)) AS budget_amount,
         CAST(right(label, 2) AS INTEGER) AS yy,
         list_position({_MONTHS}, lower(left(label, 3))) AS mm
  FROM budget_long
),
budget AS (
  SELECT printf('%04d-%02d', CASE WHEN b.yy >= {config.TWO_DIGIT_YEAR_PIVOT} THEN 1900 + b.yy ELSE 2000 + b.yy END, b.mm)
           AS period,
         b.cost_center, {_norm_account('b.account_name')} AS account,
         CASE WHEN ch.pnl_group IS NULL OR trim(ch.pnl_group) = '' THEN 'UNMAPPED' ELSE ch.pnl_group END AS pnl_group,
         CAST(CASE WHEN ch.pnl_group = 'Revenue' THEN -b.budget_amount ELSE b.budget_amount END AS DECIMAL(20,2))
           AS amount,
         'Budget' AS scenario
  FROM budget_cells b LEFT JOIN chart ch ON {_norm_account('b.account_name')} = ch.account
),
fact AS (
  SELECT period, cost_center, account, pnl_group, amount, scenario FROM actual
  UNION ALL
  SELECT period, cost_center, account, pnl_group, amount, scenario FROM budget
),
group_sums AS (
  SELECT period, pnl_group,
         CAST(COALESCE(sum(amount) FILTER (WHERE scenario = 'Actual'), 0) AS DECIMAL(38,2)) AS actual,
         CAST(COALESCE(sum(amount) FILTER (WHERE scenario = 'Budget'), 0) AS DECIMAL(38,2)) AS budget
  FROM fact GROUP BY period, pnl_group
),
headline AS (
  SELECT period,
    CAST(COALESCE(sum(actual) FILTER (WHERE pnl_group = 'Revenue'), 0) AS DECIMAL(38,2)) AS rev_a,
    CAST(COALESCE(sum(budget) FILTER (WHERE pnl_group = 'Revenue'), 0) AS DECIMAL(38,2)) AS rev_b,
    CAST(COALESCE(sum(actual) FILTER (WHERE pnl_group = 'COGS'), 0) AS DECIMAL(38,2)) AS cogs_a,
    CAST(COALESCE(sum(budget) FILTER (WHERE pnl_group = 'COGS'), 0) AS DECIMAL(38,2)) AS cogs_b,
    CAST(COALESCE(sum(CASE WHEN pnl_group = 'Revenue' THEN actual
                           WHEN pnl_group IN ('COGS', 'Store Opex', 'G&A', 'UNMAPPED', 'D&A') THEN -actual END), 0)
         AS DECIMAL(38,2)) AS ebit_a,
    CAST(COALESCE(sum(CASE WHEN pnl_group = 'Revenue' THEN budget
                           WHEN pnl_group IN ('COGS', 'Store Opex', 'G&A', 'UNMAPPED', 'D&A') THEN -budget END), 0)
         AS DECIMAL(38,2)) AS ebit_b
  FROM group_sums GROUP BY period
),
store_var AS (
  SELECT f.period, f.cost_center,
         CAST(COALESCE(sum(amount) FILTER (WHERE scenario = 'Actual'), 0) AS DECIMAL(38,2)) AS actual,
         CAST(COALESCE(sum(amount) FILTER (WHERE scenario = 'Budget'), 0) AS DECIMAL(38,2)) AS budget
  FROM fact f WHERE pnl_group = 'Revenue' GROUP BY f.period, f.cost_center
),
dim_cc AS (
  SELECT store_code AS cost_center, store_name, region, format, open_date FROM store_master
  UNION ALL
  SELECT * FROM (VALUES ('HQ', 'Head Office', 'HQ', 'HQ', NULL::DATE),
                        ('UNASSIGNED', 'Unassigned', 'Unknown', 'Unknown', NULL::DATE)) v(cost_center, store_name, region, format, open_date)
  WHERE cost_center NOT IN (SELECT store_code FROM store_master)
)"""

BRIDGE_CTES = """
aligned AS (
  SELECT COALESCE(a.store, b.store) AS store, COALESCE(a.period, b.period) AS period,
         COALESCE(a.category, b.category) AS category,
         COALESCE(a.units, 0)::BIGINT AS units, COALESCE(a.revenue, 0)::BIGINT AS revenue,
         COALESCE(a.avg_price, 0)::BIGINT AS avg_price, COALESCE(b.budget_units, 0)::BIGINT AS budget_units,
         COALESCE(b.budget_price, 0)::DECIMAL(20,2) AS budget_price,
         COALESCE(b.budget_revenue, 0)::DECIMAL(20,2) AS budget_revenue
  FROM volume_price a FULL OUTER JOIN budget_drivers b
    ON a.store = b.store AND a.period = b.period AND a.category = b.category
),
effects AS (
  SELECT *, CAST((units - budget_units)::DECIMAL(20,0) * budget_price AS DECIMAL(38,2)) AS volume_effect,
            CAST((avg_price::DECIMAL(20,0) - budget_price) * units::DECIMAL(20,0) AS DECIMAL(38,2)) AS price_effect
  FROM aligned
),
bridge AS (
  SELECT period, CAST(sum(budget_revenue) AS DECIMAL(38,2)) AS budget_revenue,
         CAST(sum(volume_effect) AS DECIMAL(38,2)) AS volume_effect,
         CAST(sum(price_effect) AS DECIMAL(38,2)) AS price_effect,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS actual_revenue
  FROM effects GROUP BY period
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


def _millions(expr: str) -> str:
    return f"CAST(round_even(CAST({expr} AS DOUBLE) / 1000000, 0) AS BIGINT)"


def _pct(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN NULL ELSE CAST({num} AS DOUBLE) * 100.0 / CAST({den} AS DOUBLE) END"


LEDGER = _with(LEDGER_CTES)
FACT = _with(LEDGER_CTES, BUDGET_CTES)
WITH_BRIDGE = _with(BRIDGE_CTES)

LEDGER_RAW_LOAD_SQL = LEDGER + "SELECT * FROM raw"
VOLUME_PRICE_LOAD_SQL = "SELECT store, period, category, units, revenue, avg_price FROM volume_price"
LEDGER_DEDUP_SQL = LEDGER + "SELECT line_id, document_no, posting_date, cost_center, account_name, amount_vnd, memo, extracted_at FROM dedup"
LEDGER_DEDUP_AUDIT_SQL = LEDGER + """SELECT (SELECT count(*) FROM raw) AS rows_before, (SELECT count(*) FROM dedup) AS rows_after,
  (SELECT count(*) FROM raw) - (SELECT count(*) FROM dedup) AS removed"""
LEDGER_CLEAN_LINES_SQL = LEDGER + "SELECT line_id, document_no, posting_day, period, cost_center, account, amount, memo FROM clean"
LEDGER_PARSE_FAILURES_SQL = LEDGER + """SELECT line_id, 'amount_vnd' AS field, amount_vnd AS raw_value FROM parsed
  WHERE amount_vnd IS NOT NULL AND amount IS NULL
  UNION ALL SELECT line_id, 'posting_date', posting_date FROM parsed WHERE posting_day IS NULL"""
ACTUAL_FACT_ROWS_SQL = LEDGER + "SELECT line_id, period, cost_center, account, pnl_group, amount, scenario FROM actual"
BUDGET_FACT_ROWS_SQL = FACT + "SELECT period, cost_center, account, pnl_group, amount, scenario FROM budget"
UNMAPPED_ACCOUNT_AUDIT_SQL = LEDGER + """SELECT count(*)::BIGINT AS unmapped_rows,
  COALESCE(list_sort(list(DISTINCT account) FILTER (WHERE account IS NOT NULL)), []) AS unmapped_accounts
  FROM actual WHERE pnl_group = 'UNMAPPED'"""
ACCOUNTS_MISSING_FROM_CHART_SQL = FACT + """SELECT DISTINCT account FROM fact
  WHERE account IS NOT NULL AND account NOT IN (SELECT account FROM chart)"""
UNASSIGNED_COST_CENTER_LINES_SQL = LEDGER + """SELECT line_id, document_no, period, account, pnl_group, amount, memo
  FROM actual WHERE cost_center = 'UNASSIGNED'"""
ACTUAL_LOAD_PROFILE_SQL = LEDGER + """SELECT count(*)::BIGINT AS actual_rows, count(DISTINCT period)::BIGINT AS periods,
  count(DISTINCT account)::BIGINT AS accounts, count(DISTINCT cost_center)::BIGINT AS cost_centers,
  max(period) AS latest_period FROM actual"""
ACCOUNT_NAME_VARIANTS_SQL = LEDGER + """SELECT d.account_name, c.account, c.pnl_group, count(*)::BIGINT AS lines
  FROM dedup d JOIN (SELECT DISTINCT account_name, a.account, a.pnl_group FROM dedup JOIN actual a USING (line_id)) c
    ON d.account_name IS NOT DISTINCT FROM c.account_name
  GROUP BY d.account_name, c.account, c.pnl_group"""
COST_CENTER_VARIANTS_SQL = FACT + """SELECT d.cost_center AS raw_cost_center, c.cost_center,
  c.cost_center IN (SELECT cost_center FROM dim_cc) AS in_dimension, count(*)::BIGINT AS lines
  FROM dedup d JOIN clean c USING (line_id) GROUP BY d.cost_center, c.cost_center"""
DIM_COSTCENTER_BUILD_SQL = FACT + "SELECT * FROM dim_cc"
DIM_DATE_BUILD_SQL = FACT + """SELECT period, CAST(left(period, 4) AS INTEGER) AS year, CAST(right(period, 2) AS INTEGER) AS month,
  strftime(CAST(period || '-01' AS DATE), '%b') AS month_name,
  'Q' || CAST((CAST(right(period, 2) AS INTEGER) - 1) // 3 + 1 AS VARCHAR) AS quarter
  FROM (SELECT DISTINCT period FROM fact WHERE period IS NOT NULL)"""
_GROUP_ORDER = "CASE pnl_group " + " ".join(f"WHEN '{g}' THEN {o}" for g, o in config.GROUP_ORDER.items()) + " END"
DIM_ACCOUNT_BUILD_SQL = FACT + f"""SELECT account, pnl_group, sub_group, pnl_order, {_GROUP_ORDER} AS group_order FROM (
  SELECT account, pnl_group, sub_group, pnl_order FROM chart
  UNION ALL
  SELECT account, 'UNMAPPED', account,
         CAST((SELECT max(pnl_order) FROM chart) + row_number() OVER (ORDER BY account COLLATE "binary") AS INTEGER)
  FROM (SELECT DISTINCT account FROM fact WHERE account IS NOT NULL AND account NOT IN (SELECT account FROM chart)))"""
_STAR = f"""
star AS (
  SELECT f.period, CAST(left(f.period, 4) AS INTEGER) AS year,
         'Q' || CAST((CAST(right(f.period, 2) AS INTEGER) - 1) // 3 + 1 AS VARCHAR) AS quarter,
         f.cost_center, d.store_name, d.region, d.format, f.account, f.pnl_group,
         CASE WHEN ch.account IS NOT NULL THEN ch.sub_group WHEN f.account IS NOT NULL THEN f.account END AS sub_group,
         CASE WHEN ch.account IS NOT NULL THEN (CASE ch.pnl_group {" ".join(f"WHEN '{g}' THEN {o}" for g, o in config.GROUP_ORDER.items())} END)
              WHEN f.account IS NOT NULL THEN 6 END AS group_order,
         f.scenario, f.amount
  FROM fact f LEFT JOIN chart ch ON f.account = ch.account LEFT JOIN dim_cc d ON f.cost_center = d.cost_center
)"""
STAR_FACT_VIEW_SQL = FACT.rstrip() + "," + _STAR + "\nSELECT * FROM star"
_EBIT_W = "CASE WHEN pnl_group = 'Revenue' THEN 1 WHEN pnl_group IN ('COGS','Store Opex','G&A','UNMAPPED','D&A') THEN -1 ELSE 0 END"
EBIT_BY_REGION_QUARTER_SQL = FACT.rstrip() + "," + _STAR + f"""
SELECT year, quarter, region, CAST(COALESCE(sum(COALESCE(amount, 0) * {_EBIT_W}), 0) AS DECIMAL(38,2)) AS ebit_actual
FROM star WHERE scenario = 'Actual' GROUP BY year, quarter, region"""
REGION_PNL_BY_QUARTER_SQL = FACT.rstrip() + "," + _STAR + """
SELECT year, quarter, region, pnl_group,
  CAST(COALESCE(sum(amount) FILTER (WHERE scenario = 'Actual'), 0) AS DECIMAL(38,2)) AS actual,
  CAST(COALESCE(sum(amount) FILTER (WHERE scenario = 'Budget'), 0) AS DECIMAL(38,2)) AS budget,
  CAST(COALESCE(sum(amount) FILTER (WHERE scenario = 'Actual'), 0) - COALESCE(sum(amount) FILTER (WHERE scenario = 'Budget'), 0) AS DECIMAL(38,2)) AS variance
FROM star GROUP BY year, quarter, region, pnl_group"""
STAR_KEY_COVERAGE_SQL = FACT.rstrip() + """,
dim_acct AS (SELECT account FROM chart UNION SELECT account FROM fact WHERE account IS NOT NULL),
dim_per AS (SELECT DISTINCT period FROM fact WHERE period IS NOT NULL)
SELECT 'account' AS dimension, count(*)::BIGINT AS fact_rows, count(DISTINCT account)::BIGINT AS keys
  FROM fact WHERE account IS NULL OR account NOT IN (SELECT account FROM dim_acct)
UNION ALL SELECT 'cost_center', count(*)::BIGINT, count(DISTINCT cost_center)::BIGINT
  FROM fact WHERE cost_center IS NULL OR cost_center NOT IN (SELECT cost_center FROM dim_cc)
UNION ALL SELECT 'period', count(*)::BIGINT, count(DISTINCT period)::BIGINT
  FROM fact WHERE period IS NULL OR period NOT IN (SELECT period FROM dim_per)"""


def _pivot_by(keys: str) -> str:
    return FACT + f"""SELECT period, {keys},
  CAST(COALESCE(sum(amount) FILTER (WHERE scenario = 'Actual'), 0) AS DECIMAL(38,2)) AS actual,
  CAST(COALESCE(sum(amount) FILTER (WHERE scenario = 'Budget'), 0) AS DECIMAL(38,2)) AS budget,
  CAST(COALESCE(sum(amount) FILTER (WHERE scenario = 'Actual'), 0) - COALESCE(sum(amount) FILTER (WHERE scenario = 'Budget'), 0) AS DECIMAL(38,2)) AS variance
  FROM fact GROUP BY period, {keys}"""


SCENARIO_PIVOT_BY_GROUP_SQL = _pivot_by("pnl_group")
ACCOUNT_VARIANCE_SQL = _pivot_by("account, pnl_group")
STORE_PNL_PIVOT_SQL = _pivot_by("cost_center, pnl_group")
_LAYOUT = ", ".join(f"({i + 1}, '{g}')" for i, g in enumerate(config.STATEMENT_LINES))
PNL_STATEMENT_SQL = FACT + f"""SELECT p.period, l.line_order, l.pnl_group, v.actual, v.budget,
  CAST(v.actual - v.budget AS DECIMAL(38,2)) AS variance
  FROM (SELECT DISTINCT period FROM group_sums) p CROSS JOIN (VALUES {_LAYOUT}) l(line_order, pnl_group)
  LEFT JOIN group_sums v ON v.period IS NOT DISTINCT FROM p.period AND v.pnl_group = l.pnl_group"""
PNL_STATEMENT_MILLIONS_SQL = FACT + f"""SELECT p.period, l.line_order, l.pnl_group, {_millions('v.actual')} AS actual_m,
  {_millions('v.budget')} AS budget_m, {_millions('v.actual - v.budget')} AS var_m
  FROM (SELECT DISTINCT period FROM group_sums) p CROSS JOIN (VALUES {_LAYOUT}) l(line_order, pnl_group)
  LEFT JOIN group_sums v ON v.period IS NOT DISTINCT FROM p.period AND v.pnl_group = l.pnl_group"""
REVENUE_KPI_SQL = FACT + f"""SELECT period, rev_a AS revenue_actual, rev_b AS revenue_budget,
  CAST(rev_a - rev_b AS DECIMAL(38,2)) AS revenue_variance, {_pct('rev_a - rev_b', 'rev_b')} AS revenue_var_pct FROM headline"""
GROSS_MARGIN_PCT_SQL = FACT + f"""SELECT period, {_pct('rev_a - cogs_a', 'rev_a')} AS gm_actual,
  {_pct('rev_b - cogs_b', 'rev_b')} AS gm_budget FROM headline"""
EBIT_SUMMARY_SQL = FACT + f"""SELECT period, ebit_a AS ebit_actual, ebit_b AS ebit_budget,
  CAST(ebit_a - ebit_b AS DECIMAL(38,2)) AS ebit_variance, {_pct('ebit_a - ebit_b', 'ebit_b')} AS ebit_var_pct FROM headline"""
EBIT_BY_COST_CENTER_SQL = FACT + f"""SELECT period, cost_center,
  CAST(COALESCE(sum(COALESCE(amount, 0) * {_EBIT_W}) FILTER (WHERE scenario = 'Actual'), 0) AS DECIMAL(38,2)) AS ebit_actual,
  CAST(COALESCE(sum(COALESCE(amount, 0) * {_EBIT_W}) FILTER (WHERE scenario = 'Budget'), 0) AS DECIMAL(38,2)) AS ebit_budget,
  CAST(COALESCE(sum(COALESCE(amount, 0) * {_EBIT_W}) FILTER (WHERE scenario = 'Actual'), 0)
     - COALESCE(sum(COALESCE(amount, 0) * {_EBIT_W}) FILTER (WHERE scenario = 'Budget'), 0) AS DECIMAL(38,2)) AS ebit_variance
  FROM fact GROUP BY period, cost_center"""
STORE_REVENUE_VARIANCE_SQL = FACT + """SELECT s.period, s.cost_center, d.store_name, s.actual, s.budget,
  CAST(s.actual - s.budget AS DECIMAL(38,2)) AS variance
  FROM store_var s LEFT JOIN dim_cc d ON s.cost_center = d.cost_center"""
STORE_VARIANCE_RANKING_SQL = FACT + f"""SELECT s.period,
  CAST(row_number() OVER (PARTITION BY s.period ORDER BY s.actual - s.budget, s.cost_center COLLATE "binary") AS INTEGER) AS rank,
  s.cost_center, d.store_name, CAST(s.actual - s.budget AS DECIMAL(38,2)) AS variance,
  {_millions('s.actual - s.budget')} AS var_m
  FROM store_var s LEFT JOIN dim_cc d ON s.cost_center = d.cost_center"""


def _top_sql(direction: str, k: int = config.DEFAULT_TOP_K) -> str:
    return FACT + f"""SELECT period, rank, cost_center, var_m FROM (
  SELECT period, cost_center, var_m,
    CAST(row_number() OVER (PARTITION BY period ORDER BY var_m {direction}, cost_center COLLATE "binary" {direction}) AS INTEGER) AS rank
  FROM (SELECT period, cost_center, {_millions('actual - budget')} AS var_m FROM store_var)) WHERE rank <= {k}"""


TOP_STORE_MISSES_SQL = _top_sql("ASC")
TOP_STORE_BEATS_SQL = _top_sql("DESC")
BRIDGE_LINE_EFFECTS_SQL = WITH_BRIDGE + "SELECT * FROM effects"
REVENUE_BRIDGE_SQL = WITH_BRIDGE + """SELECT *, CAST(actual_revenue - budget_revenue - volume_effect - price_effect AS DECIMAL(38,2))
  AS residual FROM bridge"""
REVENUE_BRIDGE_BY_CATEGORY_SQL = WITH_BRIDGE + """SELECT period, category, CAST(sum(budget_revenue) AS DECIMAL(38,2)) AS budget_revenue,
  CAST(sum(volume_effect) AS DECIMAL(38,2)) AS volume_effect, CAST(sum(price_effect) AS DECIMAL(38,2)) AS price_effect,
  CAST(sum(revenue) AS DECIMAL(38,2)) AS actual_revenue FROM effects GROUP BY period, category"""
_TIE = """
tie AS (
  SELECT f.period, f.fact_revenue, s.source_revenue, CAST(f.fact_revenue - s.source_revenue AS DECIMAL(38,2)) AS diff
  FROM (SELECT period, CAST(COALESCE(sum(amount), 0) AS DECIMAL(38,2)) AS fact_revenue FROM actual
        WHERE pnl_group = 'Revenue' GROUP BY period) f
  JOIN (SELECT period, CAST(sum(revenue) AS DECIMAL(38,2)) AS source_revenue FROM volume_price GROUP BY period) s
    ON f.period = s.period
)"""
REVENUE_TIE_OUT_BY_PERIOD_SQL = LEDGER.rstrip() + "," + _TIE + "\nSELECT * FROM tie"
REVENUE_TIE_OUT_CHECK_SQL = LEDGER.rstrip() + "," + _TIE + """
SELECT count(*)::BIGINT AS common_periods, CAST(COALESCE(sum(abs(diff)), 0) AS DECIMAL(38,2)) AS abs_diff_total,
  COALESCE(sum(abs(diff)), 0) < 1 AS passed FROM tie"""
BUDGET_MONTH_COVERAGE_SQL = FACT + f"""SELECT cost_center, account, count(DISTINCT period)::BIGINT AS months,
  count(DISTINCT period) = 12 AS complete FROM budget WHERE period LIKE '{config.DEFAULT_BUDGET_YEAR}%'
  GROUP BY cost_center, account"""
CLOSE_WAREHOUSE_BUILD_SQL = FACT + "SELECT * FROM fact"
RECLOSE_PERIOD_SQL = FACT + f"SELECT * FROM fact WHERE period = '{config.DEFAULT_CLOSE_PERIOD}'"
CLOSE_VARIANCE_ANALYSIS_SQL = _with(LEDGER_CTES, BUDGET_CTES, BRIDGE_CTES) + f"""SELECT h.period,
  h.rev_a AS revenue_actual, h.rev_b AS revenue_budget, CAST(h.rev_a - h.rev_b AS DECIMAL(38,2)) AS revenue_variance,
  {_pct('h.rev_a - h.rev_b', 'h.rev_b')} AS revenue_var_pct,
  {_pct('h.rev_a - h.cogs_a', 'h.rev_a')} AS gm_actual, {_pct('h.rev_b - h.cogs_b', 'h.rev_b')} AS gm_budget,
  h.ebit_a AS ebit_actual, h.ebit_b AS ebit_budget, CAST(h.ebit_a - h.ebit_b AS DECIMAL(38,2)) AS ebit_variance,
  b.budget_revenue AS bridge_budget_revenue, b.volume_effect, b.price_effect, b.actual_revenue AS bridge_actual_revenue,
  CAST(b.actual_revenue - b.budget_revenue - b.volume_effect - b.price_effect AS DECIMAL(38,2)) AS residual
  FROM headline h LEFT JOIN bridge b ON h.period = b.period"""



def _money_label(expr: str, signed: bool = False) -> str:
    rounded = f"round_even(CAST({expr} AS DOUBLE) / 1000000, 0)"
    sign = f"CASE WHEN {expr} < 0 THEN '-' ELSE '{'+' if signed else ''}' END"
    return f"CASE WHEN {expr} IS NULL THEN NULL ELSE {sign} || format('{{:,}}', CAST(abs({rounded}) AS BIGINT)) END"


def _pct_label(expr: str, signed: bool = False) -> str:
    sign = f"CASE WHEN {expr} < 0 THEN '-' ELSE '{'+' if signed else ''}' END"
    return (f"CASE WHEN {expr} IS NULL THEN NULL ELSE {sign} || format('{{:.1f}}', abs(round_even({expr}, 1))) || '%' END")


_KPIS = f"""
kpis AS (
  SELECT period, rev_a, rev_b, rev_a - rev_b AS rev_v, {_pct('rev_a - rev_b', 'rev_b')} AS rev_p,
         {_pct('rev_a - cogs_a', 'rev_a')} AS gm_a, {_pct('rev_b - cogs_b', 'rev_b')} AS gm_b,
         ebit_a, ebit_b, ebit_a - ebit_b AS ebit_v, {_pct('ebit_a - ebit_b', 'ebit_b')} AS ebit_p
  FROM headline
)"""
HEADLINE_KPI_LABELS_SQL = FACT.rstrip() + "," + _KPIS + f"""
SELECT period, {_money_label('rev_a')} AS revenue_actual_label, {_money_label('rev_b')} AS revenue_budget_label,
  {_money_label('rev_v', True)} AS revenue_var_label, {_pct_label('rev_p', True)} AS revenue_var_pct_label,
  {_pct_label('gm_a')} AS gm_actual_label, {_pct_label('gm_b')} AS gm_budget_label,
  {_money_label('ebit_a')} AS ebit_actual_label, {_money_label('ebit_b')} AS ebit_budget_label,
  {_money_label('ebit_v', True)} AS ebit_var_label, {_pct_label('ebit_p', True)} AS ebit_var_pct_label
FROM kpis"""
CLOSE_QUALITY_GATE_SQL = FACT.rstrip() + "," + _TIE + f""",
coverage AS (
  SELECT count(DISTINCT period) AS months FROM budget WHERE period LIKE '{config.DEFAULT_BUDGET_YEAR}%'
  GROUP BY cost_center, account
),
checks AS (
  SELECT 1 AS check_id, 'revenue_tie_out' AS "check", COALESCE((SELECT sum(abs(diff)) FROM tie), 0) AS observed,
         COALESCE((SELECT sum(abs(diff)) FROM tie), 0) < 1 AS passed
  UNION ALL SELECT 2, 'actual_row_count', (SELECT count(*) FROM actual), (SELECT count(*) FROM actual) = (SELECT count(*) FROM dedup)
  UNION ALL SELECT 3, 'actual_period_not_null', (SELECT count(*) FROM actual WHERE period IS NULL),
                   (SELECT count(*) FROM actual WHERE period IS NULL) = 0
  UNION ALL SELECT 4, 'group_not_null', (SELECT count(*) FROM fact WHERE pnl_group IS NULL),
                   (SELECT count(*) FROM fact WHERE pnl_group IS NULL) = 0
  UNION ALL SELECT 5, 'budget_complete', (SELECT count(*) FROM coverage WHERE months <> 12),
                   (SELECT count(*) FROM coverage WHERE months <> 12) = 0
  UNION ALL SELECT 6, 'cost_center_not_null', (SELECT count(*) FROM fact WHERE cost_center IS NULL),
                   (SELECT count(*) FROM fact WHERE cost_center IS NULL) = 0
)
SELECT check_id, "check", passed, CAST(observed AS DECIMAL(38,2)) AS observed FROM checks"""

LATE_POSTINGS_BY_PERIOD_SQL = LEDGER + """SELECT a.period, count(*)::BIGINT AS late_lines,
  CAST(COALESCE(sum(a.amount), 0) AS DECIMAL(38,2)) AS late_amount, max(d.extracted_at) AS last_extracted
FROM actual a JOIN dedup d USING (line_id) JOIN parsed p USING (line_id)
WHERE d.extracted_at >= CAST(last_day(p.posting_day) + INTERVAL 1 DAY AS TIMESTAMPTZ)
GROUP BY a.period"""
REVENUE_TIE_OUT_ALL_PERIODS_SQL = LEDGER + """SELECT COALESCE(f.period, s.period) AS period, f.fact_revenue, s.source_revenue,
  CAST(f.fact_revenue - s.source_revenue AS DECIMAL(38,2)) AS diff, f.period IS NOT NULL AS in_fact,
  s.period IS NOT NULL AS in_source
FROM (SELECT period, CAST(COALESCE(sum(amount), 0) AS DECIMAL(38,2)) AS fact_revenue FROM actual
      WHERE pnl_group = 'Revenue' GROUP BY period) f
FULL OUTER JOIN (SELECT period, CAST(sum(revenue) AS DECIMAL(38,2)) AS source_revenue FROM volume_price GROUP BY period) s
  ON f.period = s.period"""
BUDGET_MISSING_PAIRS_SQL = FACT + f"""SELECT cost_center, account, count(*)::BIGINT AS actual_lines,
  CAST(COALESCE(sum(amount), 0) AS DECIMAL(38,2)) AS actual_amount
FROM actual a WHERE period LIKE '{config.DEFAULT_BUDGET_YEAR}%'
  AND NOT EXISTS (SELECT 1 FROM budget b WHERE b.period LIKE '{config.DEFAULT_BUDGET_YEAR}%'
                  AND b.cost_center = a.cost_center AND b.account = a.account)
GROUP BY cost_center, account"""
LEDGER_HIDDEN_COPIES_SQL = LEDGER + """SELECT k.line_id, k.other_line_ids, a.document_no, a.period, a.cost_center, a.account, a.pnl_group, a.amount,
  CAST(COALESCE(a.amount * len(k.other_line_ids), 0) AS DECIMAL(38,2)) AS overstated
FROM (SELECT min(c.line_id) AS line_id, list_sort(list(c.line_id))[2:] AS other_line_ids
      FROM clean c JOIN parsed p USING (line_id)
      WHERE p.posting_day IS NOT NULL AND (p.amount_vnd IS NULL OR p.amount IS NOT NULL)
      GROUP BY c.document_no, c.posting_day, c.cost_center, c.account, c.amount, c.memo HAVING count(*) > 1) k
JOIN actual a USING (line_id)"""
UNASSIGNED_LINE_TRACING_SQL = LEDGER + """,
witness AS (
  SELECT document_no, regexp_extract(document_no, '(?s)^(.*)-', 1) AS series, cost_center FROM clean
  WHERE cost_center <> 'UNASSIGNED' AND (cost_center = 'HQ' OR cost_center IN (SELECT store_code FROM store_master))
),
judged AS (
  SELECT a.line_id, a.document_no, a.period, a.pnl_group, a.amount,
    (SELECT CASE WHEN count(DISTINCT w.cost_center) = 1 THEN {'c': min(w.cost_center), 'b': 'document', 'n': count(*)} END
     FROM witness w WHERE w.document_no = a.document_no) AS d,
    (SELECT CASE WHEN count(DISTINCT w.cost_center) = 1 THEN {'c': min(w.cost_center), 'b': 'series', 'n': count(*)} END
     FROM witness w WHERE w.document_no LIKE '%-%' AND a.document_no LIKE '%-%'
       AND w.series = regexp_extract(a.document_no, '(?s)^(.*)-', 1)) AS s
  FROM actual a WHERE a.cost_center = 'UNASSIGNED'
)
SELECT line_id, document_no, period, pnl_group, amount, COALESCE(d, s).c AS proposed_cost_center, COALESCE(d, s).b AS basis,
  COALESCE(COALESCE(d, s).n, 0) AS witnesses FROM judged"""
LIKE_FOR_LIKE_REVENUE_SQL = """WITH prior AS (
  SELECT * REPLACE (printf('%04d', CAST(left(period, 4) AS INTEGER) + 1) || right(period, 3) AS period) FROM volume_price
),
matched AS (
  SELECT COALESCE(n.period, p.period) AS period, COALESCE(n.store, p.store) AS store,
    COALESCE(n.units, 0) AS units, COALESCE(p.units, 0) AS prior_units,
    COALESCE(n.avg_price, 0) AS price, COALESCE(p.avg_price, 0) AS prior_price
  FROM volume_price n FULL JOIN prior p ON n.period = p.period AND n.store = p.store AND n.category = p.category
),
parts AS (
  SELECT m.period,
    (SELECT sum(revenue) FROM prior WHERE period = m.period) AS prior_revenue,
    (SELECT COALESCE(sum(revenue), 0) FROM volume_price n WHERE period = m.period
       AND NOT EXISTS (SELECT 1 FROM prior p WHERE p.period = n.period AND p.store = n.store)) AS opened,
    (SELECT -COALESCE(sum(revenue), 0) FROM prior p WHERE period = m.period
       AND NOT EXISTS (SELECT 1 FROM volume_price n WHERE p.period = n.period AND p.store = n.store)) AS closed,
    e.volume_effect, e.price_effect,
    (SELECT sum(revenue) FROM volume_price WHERE period = m.period) AS revenue
  FROM (SELECT period FROM volume_price INTERSECT SELECT period FROM prior) m
  LEFT JOIN (SELECT period, sum((units - prior_units) * prior_price) AS volume_effect, sum((price - prior_price) * units) AS price_effect
        FROM matched x WHERE EXISTS (SELECT 1 FROM prior p WHERE p.period = x.period AND p.store = x.store)
          AND EXISTS (SELECT 1 FROM volume_price n WHERE n.period = x.period AND n.store = x.store)
        GROUP BY period) e ON e.period = m.period
)
SELECT period, prior_revenue, opened, closed, volume_effect, price_effect,
  revenue - prior_revenue - opened - closed - volume_effect - price_effect AS residual, revenue,
  100.0::DOUBLE * ((revenue - opened) - (prior_revenue + closed)) / nullif(prior_revenue + closed, 0) AS comparable_growth_pct
FROM parts"""
PAYLOAD_NUMERIC_LEAVES_SQL = """SELECT d.period, t.fullkey AS path,
  CAST(CASE WHEN t.type = 'BOOLEAN' THEN CASE WHEN t.atom = 'true' THEN 1 ELSE 0 END
            ELSE TRY_CAST(t.atom AS DECIMAL(38,6)) END AS DECIMAL(38,6)) AS value
FROM payload_docs d, json_tree(d.payload) t
WHERE t.type IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE', 'BOOLEAN')"""
PAYLOAD_ALLOWED_NUMBERS_SQL = f"""WITH leaves AS ({PAYLOAD_NUMERIC_LEAVES_SQL})
SELECT DISTINCT period, value FROM (
  SELECT period, value FROM leaves WHERE value IS NOT NULL
  UNION ALL SELECT period, abs(value) FROM leaves WHERE value IS NOT NULL)"""


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over views named after the input tables."""
    return {
        "ledger_raw_load": LEDGER_RAW_LOAD_SQL,
        "volume_price_load": VOLUME_PRICE_LOAD_SQL,
        "ledger_dedup": LEDGER_DEDUP_SQL,
        "ledger_dedup_audit": LEDGER_DEDUP_AUDIT_SQL,
        "ledger_clean_lines": LEDGER_CLEAN_LINES_SQL,
        "ledger_parse_failures": LEDGER_PARSE_FAILURES_SQL,
        "actual_fact_rows": ACTUAL_FACT_ROWS_SQL,
        "incremental_ledger_ingest": ACTUAL_FACT_ROWS_SQL,
        "budget_fact_rows": BUDGET_FACT_ROWS_SQL,
        "unmapped_account_audit": UNMAPPED_ACCOUNT_AUDIT_SQL,
        "accounts_missing_from_chart": ACCOUNTS_MISSING_FROM_CHART_SQL,
        "unassigned_cost_center_lines": UNASSIGNED_COST_CENTER_LINES_SQL,
        "actual_load_profile": ACTUAL_LOAD_PROFILE_SQL,
        "account_name_variants": ACCOUNT_NAME_VARIANTS_SQL,
        "cost_center_variants": COST_CENTER_VARIANTS_SQL,
        "dim_costcenter_build": DIM_COSTCENTER_BUILD_SQL,
        "dim_date_build": DIM_DATE_BUILD_SQL,
        "dim_account_build": DIM_ACCOUNT_BUILD_SQL,
        "star_fact_view": STAR_FACT_VIEW_SQL,
        "star_key_coverage": STAR_KEY_COVERAGE_SQL,
        "ebit_by_region_quarter": EBIT_BY_REGION_QUARTER_SQL,
        "region_pnl_by_quarter": REGION_PNL_BY_QUARTER_SQL,
        "scenario_pivot_by_group": SCENARIO_PIVOT_BY_GROUP_SQL,
        "account_variance": ACCOUNT_VARIANCE_SQL,
        "store_pnl_pivot": STORE_PNL_PIVOT_SQL,
        "pnl_statement": PNL_STATEMENT_SQL,
        "pnl_statement_millions": PNL_STATEMENT_MILLIONS_SQL,
        "revenue_kpi": REVENUE_KPI_SQL,
        "gross_margin_pct": GROSS_MARGIN_PCT_SQL,
        "ebit_summary": EBIT_SUMMARY_SQL,
        "ebit_by_cost_center": EBIT_BY_COST_CENTER_SQL,
        "store_revenue_variance": STORE_REVENUE_VARIANCE_SQL,
        "store_variance_ranking": STORE_VARIANCE_RANKING_SQL,
        "top_store_misses": TOP_STORE_MISSES_SQL,
        "top_store_beats": TOP_STORE_BEATS_SQL,
        "bridge_line_effects": BRIDGE_LINE_EFFECTS_SQL,
        "revenue_bridge": REVENUE_BRIDGE_SQL,
        "revenue_bridge_by_category": REVENUE_BRIDGE_BY_CATEGORY_SQL,
        "revenue_tie_out_by_period": REVENUE_TIE_OUT_BY_PERIOD_SQL,
        "revenue_tie_out_check": REVENUE_TIE_OUT_CHECK_SQL,
        "budget_month_coverage": BUDGET_MONTH_COVERAGE_SQL,
        "close_warehouse_build": CLOSE_WAREHOUSE_BUILD_SQL,
        "reclose_period": RECLOSE_PERIOD_SQL,
        "close_variance_analysis": CLOSE_VARIANCE_ANALYSIS_SQL,
        "headline_kpi_labels": HEADLINE_KPI_LABELS_SQL,
        "close_quality_gate": CLOSE_QUALITY_GATE_SQL,
        "ledger_hidden_copies": LEDGER_HIDDEN_COPIES_SQL,
        "unassigned_line_tracing": UNASSIGNED_LINE_TRACING_SQL,
        "like_for_like_revenue": LIKE_FOR_LIKE_REVENUE_SQL,
        "payload_numeric_leaves": PAYLOAD_NUMERIC_LEAVES_SQL,
        "payload_allowed_numbers": PAYLOAD_ALLOWED_NUMBERS_SQL,
        "late_postings_by_period": LATE_POSTINGS_BY_PERIOD_SQL,
        "revenue_tie_out_all_periods": REVENUE_TIE_OUT_ALL_PERIODS_SQL,
        "budget_missing_pairs": BUDGET_MISSING_PAIRS_SQL,
    }
