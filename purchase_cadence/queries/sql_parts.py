"""Shared common table expressions (CTEs) used to build the queries' SQL definitions.

They express each computation as directly as possible, without the Spark code's scalability optimisations.
"""

from purchase_cadence.sources.csv_exports import MISSING_TOKENS

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
SILVERMAN_BANDWIDTH = "0.9 * CASE WHEN iqr > 0 THEN least(std, iqr / 1.34) WHEN std > 0 THEN std ELSE 1 END * pow(n, -0.2)"
SCOTT_BANDWIDTH = "std * pow(n, -0.2)"
REPORT_PADDING = "greatest(3 * h, greatest(1, longest - shortest) / 1e6)"
SUMMARY_COLUMNS = "n, " + ", ".join(
    f"CASE WHEN abs({name}) < 1e-9 THEN 0 ELSE {name} END AS {name}"
    for name in ("mean", "median", "std", "iqr", "cv", "skew", "kurtosis")
)


def days_between(start: str, end: str) -> str:
    """Return SQL for the number of complete 24-hour periods between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start})) // 86400000000"


def parse_number(expr: str) -> str:
    """Return SQL that parses a number in decimal or scientific notation, yielding null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}') THEN try_cast({expr} AS DOUBLE) END"


def parsed_date(expr: str) -> str:
    """Return SQL that parses a timestamp in any supported format, yielding null if none matches."""
    date_formats = ("%Y-%m-%d", "%m/%d/%Y", "%Y/%m/%d", "%b %d, %Y", "%Y%m%d")
    formats = [
        date_fmt + time_fmt
        for date_fmt in date_formats
        for time_fmt in ("", " %H:%M", " %H:%M:%S")
    ]
    return f"try_strptime(trim({expr}), {[*formats, '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']})"


def gaps(
    source: str = "purchases",
    keys: str = "user_id, category",
    order_by: str = "order_date, line_id",
) -> str:
    """Build the `waits` CTE: rows of `source` with a positive gap `x` since the previous purchase."""
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in [*keys.split(", "), "order_date"]
    )
    return f"""waits AS (
    SELECT *, lag(order_date) OVER w AS prev_order_date, row_number() OVER w AS purchase_seq,
           {days_between("lag(order_date) OVER w", "order_date")} AS x
    FROM {source} WHERE {not_null_filter}
    WINDOW w AS (PARTITION BY {keys} ORDER BY {order_by}) QUALIFY x > 0)"""


def intervals(source: str = "purchases", tiebreaker: str = "line_id") -> str:
    """Build a subquery that computes the interval table from `source` by user and category."""
    return f"""(
    SELECT * EXCLUDE (seq), {days_between("prev_order_date", "order_date")} AS interval_days, seq AS purchase_seq,
           strftime(order_date, '%Y-%m') AS purchase_month,
           strftime(prev_order_date, '%Y-%m') AS prev_purchase_month
    FROM (SELECT *, CASE WHEN category IS NOT NULL THEN lag(order_date) OVER w END AS prev_order_date,
                 CASE WHEN category IS NOT NULL THEN row_number() OVER w END AS seq
          FROM {source} WHERE user_id IS NOT NULL
          WINDOW w AS (PARTITION BY user_id, category ORDER BY order_date NULLS LAST, {tiebreaker}))
    QUALIFY max(seq) OVER (PARTITION BY user_id) >= 2)"""


def statistics(keys: str = "category", min_samples: int = 2) -> str:
    """Build the `stats` CTE: moments and quartiles of `waits`, grouped by `keys`."""
    return f"""stats AS (
    SELECT {keys and keys + ","} count(*) AS n, min(x)::DOUBLE AS shortest, max(x)::DOUBLE AS longest,
           avg(x) AS mean, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3, stddev_samp(x) AS std,
           CASE WHEN n > 1 THEN q3 - q1 END AS iqr, std / mean AS cv,
           CASE WHEN longest > shortest THEN skewness(centred) END AS skew,
           CASE WHEN longest > shortest THEN kurtosis(centred) END AS kurtosis
    FROM (SELECT *, x - avg(x) OVER ({keys and "PARTITION BY " + keys}) AS centred FROM waits)
    GROUP BY ({keys}) HAVING n >= {min_samples})"""


def curves(
    keys: str = "category",
    grid_size: int = 2048,
    bandwidth: str = SILVERMAN_BANDWIDTH,
    padding: str = REPORT_PADDING,
    groups: str = "stats",
) -> str:
    """Build the CTEs `grids` (`groups`, each with an `id`) and `curves` (Gaussian KDE `y` of `waits` per grid point)."""
    join_condition = " AND ".join(
        f"grids.{key} IS NOT DISTINCT FROM bars.{key}" for key in keys.split(", ")
    )
    return f"""grids AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, {bandwidth} AS h, {padding} AS pad, shortest - pad AS low,
           (longest + pad - low) / {grid_size - 1} AS step
    FROM {groups}),
curves AS (
    SELECT id, grid_idx, any_value(low + grid_idx * step) AS grid_x,
           sum(weight * exp(-0.5 * pow((low + grid_idx * step - x) / h, 2)) / (n * h * sqrt(2 * pi()))) AS y,
           CASE WHEN y < 1e-12 THEN 0 ELSE y END AS density
    FROM (SELECT *, unnest(range({grid_size})) AS grid_idx FROM grids WHERE longest > shortest) AS grids
    JOIN (SELECT {keys}, x, count(*) AS weight FROM waits GROUP BY ALL) AS bars ON {join_condition}
    GROUP BY id, grid_idx)"""


GAPS = gaps()
REPORTED_WAITS = f"""waits AS (
    SELECT *, {parse_number("wait_days")} AS x FROM reported_waits WHERE isfinite(x) AND x > 0)"""

# Requires `curves`. Defines `peaks` (one row per peak) and `peak_lists` (`grids` with a list of peaks per group).
PEAKS = """levels AS (SELECT *, max(y) OVER (PARTITION BY id) AS top, round(y / top, 12) AS level FROM curves),
moves AS (
    SELECT id, grid_idx, sign(lead(level) OVER (PARTITION BY id ORDER BY grid_idx) - level) AS direction
    FROM levels QUALIFY direction != 0),
tops AS (
    SELECT id, (grid_idx + 1 + lead(grid_idx) OVER w) // 2 AS grid_idx
    FROM moves WINDOW w AS (PARTITION BY id ORDER BY moves.grid_idx)
    QUALIFY direction > 0 AND lead(direction) OVER w < 0),
peaks AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY grid_idx) - 1 AS peak_no
    FROM (SELECT id, grid_idx, grid_x AS peak_days, y, level, top FROM tops JOIN levels USING (id, grid_idx)
          UNION ALL SELECT id, 0, shortest, 1, 1, 1 FROM grids WHERE longest = shortest)),
peak_lists AS (
    SELECT grids.*, coalesce(found, []) AS kde_peaks, len(kde_peaks) AS n_kde_peaks
    FROM grids
    LEFT JOIN (SELECT id, list(peak_days ORDER BY peak_days) AS found FROM peaks GROUP BY id) USING (id))"""

# Defines `prominences`: `peaks` with the prominence of each peak added.
PROMINENCES = """bounds AS (
    SELECT p.id, p.grid_idx,
           max(c.grid_idx) FILTER (c.grid_idx < p.grid_idx AND c.level > p.level) AS left_wall,
           min(c.grid_idx) FILTER (c.grid_idx > p.grid_idx AND c.level > p.level) AS right_wall
    FROM peaks p JOIN levels c USING (id) GROUP BY ALL),
bases AS (
    SELECT b.id, b.grid_idx, greatest(
        min(c.y) FILTER (c.grid_idx <= b.grid_idx AND (left_wall IS NULL OR c.grid_idx > left_wall)),
        min(c.y) FILTER (c.grid_idx >= b.grid_idx AND (right_wall IS NULL OR c.grid_idx < right_wall))) AS base
    FROM bounds b JOIN levels c USING (id) GROUP BY b.id, b.grid_idx),
prominences AS (SELECT *, y - coalesce(base, 0) AS prominence FROM peaks LEFT JOIN bases USING (id, grid_idx))"""

CATEGORY_PEAKS = f"{GAPS}, {statistics()}, {curves()}, {PEAKS}"


def _extract_export_field(header_name: str) -> str:
    field_expr = f"fields[list_position(header, '{header_name}')]"
    return f"CASE WHEN {field_expr} NOT IN {MISSING_TOKENS} THEN {field_expr} END"


# Parses `csv_lines` into `lines` (each with its `fields` and its file's `header`) and typed `records`.
EXPORTS = f"""split AS (
    SELECT *, decode(line_bytes, 'ignore') AS decoded,
           CASE WHEN line_no = 1 THEN ltrim(decoded, chr(65279)) ELSE decoded END AS line,
           CASE WHEN trim(line, ' ') = '' THEN [] ELSE
               [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] END AS fields
    FROM csv_lines),
lines AS (
    SELECT split.*, coalesce(names, []) AS header,
           [name FOR name IN ['ItemName', 'OrderDate', 'UserId']
            IF NOT list_contains(coalesce(names, []), name)] AS missing_columns
    FROM split LEFT JOIN (SELECT file_name, fields AS names FROM split WHERE line_no = 1) USING (file_name)),
records AS (
    SELECT file_name, line_no, {_extract_export_field("UserId")} AS user_id, {_extract_export_field("OrderNo")} AS order_no,
           {_extract_export_field("OrderDate")} AS date_text, {parsed_date("date_text")} AS order_date,
           {_extract_export_field("ItemName")} AS item_name, {_extract_export_field("Category")} AS category,
           try_cast(regexp_extract({_extract_export_field("Quantity")}, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS quantity,
           {parse_number(_extract_export_field("UnitPrice"))} AS unit_price, {_extract_export_field("Country")} AS country,
           {_extract_export_field("ClientType")} AS client_type
    FROM lines WHERE line_no != 1 AND missing_columns = [] AND len(fields) BETWEEN 1 AND len(header))"""

# Defines `amended`: purchases with all amendments applied, each tagged with its `origin`.
AMENDED_PURCHASES = """winners AS (
    SELECT * FROM purchase_amendments
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY amended_at DESC, amendment_id DESC) = 1),
amended AS (
    SELECT * EXCLUDE (received_at), 'kept' AS origin FROM purchases ANTI JOIN winners USING (line_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (amendment_id, amended_at, is_void),
           CASE WHEN line_id IN (SELECT line_id FROM purchases) THEN 'updated' ELSE 'inserted' END AS origin
    FROM winners WHERE NOT is_void)"""
