"""DuckDB SQL fragments shared by the query definitions. Timestamps are timezone-naive and represent UTC."""

GOLD_COLUMNS = "name, timestamp, max_range, volume_sum, delta_total_percents"
ON_SCREEN = "coalesce(delta_total_percents > 2, false)"

GOLD_DAYS = "(SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp) FROM gold_days)"

USABLE_MOVES = f"""(
    SELECT name, timestamp, delta_total_percents AS y, epoch(timestamp - TIMESTAMP '2022-01-01') / 86400 AS x
    FROM {GOLD_DAYS}
    WHERE name IS NOT NULL AND timestamp IS NOT NULL AND isfinite(delta_total_percents)
)"""

DAILY_MOVES = f"(SELECT name, timestamp::DATE AS day, sum(y) AS move FROM {USABLE_MOVES} GROUP BY ALL)"

GOLD_METRICS = """
    max(high - low) AS max_range,
    sum(volume) AS volume_sum,
    sum((open - close) / nullif(open, 0) * 100) AS delta_total_percents"""


def number(expr: str, sql_type: str) -> str:
    """Build SQL that casts a decimal, scientific-notation or NaN string to `sql_type`, or yields NULL otherwise."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN"
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') THEN try_cast(trim({expr}) AS {sql_type}) END"


def parse_lines(lines: str) -> str:
    """Build a subquery that parses CSV lines, adding a `fields` array and the typed bronze columns."""
    numeric_columns = ", ".join(
        f"{number(f'fields[{position}]', 'FLOAT')} AS {column}"
        for position, column in enumerate(
            ["open", "high", "low", "close", "volume"], start=2
        )
    )
    return rf"""(
        SELECT *,
               CASE WHEN regexp_full_match(fields[1], ' *\d{{4}}-\d\d-\d\d *')
                    THEN try_cast(fields[1] AS DATE) END AS date,
               {numeric_columns},
               nullif(fields[7], '') AS name
        FROM (
            SELECT *, list_transform(
                regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            ) AS fields
            FROM {lines}
        )
    )"""


def parse_bars(lines: str) -> str:
    """Build a subquery that applies `parse_lines` and drops blank lines."""
    return f"(SELECT * FROM {parse_lines(lines)} WHERE trim(line, ' ') <> '')"


def repaired(bars: str) -> str:
    """Build a subquery that converts bronze bars to silver, filling nulls and NaNs one column at a time."""
    for column, fallback in {
        "open": "close",
        "high": "low",
        "low": "high",
        "close": "open",
        "volume": "0",
    }.items():
        fill_expr = f"CASE WHEN {column} IS NULL OR isnan({column}) THEN {fallback} ELSE {column} END::DOUBLE"
        bars = f"(SELECT * REPLACE ({fill_expr} AS {column}) FROM {bars})"
    return bars


def flag_late_bars(bars: str) -> str:
    """Build a subquery that adds `is_late`, which is true if an earlier delivery contains a later date."""
    return f"""(
        WITH arrived AS {bars}
        SELECT *, coalesce(date < (SELECT max(date) FROM arrived WHERE delivery < bar.delivery), false) AS is_late
        FROM arrived AS bar
    )"""


def aggregate_daily(bars: str) -> str:
    """Build a subquery that aggregates silver bars into gold rows by symbol and date."""
    return f"(SELECT name, date::TIMESTAMP AS timestamp, {GOLD_METRICS} FROM {bars} GROUP BY name, date)"


def closed_days(bars: str) -> str:
    """Build a subquery that aggregates silver bars into gold rows, excluding null dates and the latest date."""
    return f"(SELECT * FROM {aggregate_daily(bars)} QUALIFY timestamp < max(timestamp) OVER ())"


def closed_days_on_time(bars: str) -> str:
    """Build a subquery that drops late bars and then applies `closed_days`."""
    return closed_days(f"(SELECT * FROM {flag_late_bars(bars)} WHERE NOT is_late)")


def typed(records: str) -> str:
    """Build a subquery that casts correction records to the gold column types."""
    return rf"""(
        SELECT * REPLACE (
            nullif(name, '') AS name,
            CASE WHEN regexp_full_match(trim(timestamp, ' '), '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
                 THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS timestamp,
            {number("max_range", "DOUBLE")} AS max_range,
            {number("volume_sum", "DOUBLE")} AS volume_sum,
            {number("delta_total_percents", "DOUBLE")} AS delta_total_percents
        )
        FROM {records}
    )"""


def exclude_big_moves(gold: str) -> str:
    """Build a subquery that excludes rows whose absolute move exceeds 2 percent."""
    return f"(SELECT * FROM {gold} WHERE (abs(delta_total_percents) > 2) IS NOT TRUE)"


def merge_corrections_by_symbol(gold: str) -> str:
    """Build a subquery that merges corrections into a gold table, using `name` as the merge key."""
    return f"""(
        WITH target AS {gold}, source AS {typed("corrections")},
        single AS (SELECT * FROM source QUALIFY count(*) OVER (PARTITION BY name) = 1)
        SELECT target.* REPLACE (
            if(single.name IS NULL, target.delta_total_percents, single.delta_total_percents) AS delta_total_percents
        )
        FROM target LEFT JOIN single ON target.name = single.name
        UNION ALL
        SELECT * FROM source WHERE NOT EXISTS (FROM target WHERE target.name = source.name)
    )"""


def add_fitted_values(gold: str) -> str:
    """Build a subquery that adds a `fitted` column to gold with the trend line values of watchlist symbols."""
    return f"""(
        SELECT {GOLD_COLUMNS},
               CASE WHEN is_point AND min(x) OVER points < max(x) OVER points
                    THEN avg(y) OVER points + regr_slope(y, x) OVER points * (x - avg(x) OVER points) END AS fitted
        FROM (
            SELECT *,
                   is_watched AND timestamp IS NOT NULL AND isfinite(delta_total_percents) AS is_point,
                   if(is_point, epoch(timestamp) / 86400, NULL) AS x,
                   if(is_point, delta_total_percents, NULL) AS y
            FROM (SELECT *, name IN (FROM watchlist) AS is_watched FROM {gold})
        )
        WINDOW points AS (PARTITION BY name)
    )"""
