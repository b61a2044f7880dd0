"""Screens, rankings, summaries and symbol correlations on the gold table."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import market, rolling, screens
from barlake.operators.components import group_linked_symbols
from barlake.operators.correlation import find_correlated_pairs, approx_correlated_pairs
from barlake.plans import shared_sql as sql
from barlake.sources.catalog import load

# Minimum correlations for treating two symbols as the same stock and as linked, respectively.
TWIN_CORRELATION = 0.9
LINK_CORRELATION = 0.85


def gold_threshold_screen(
    spark: SparkSession, data_dir: str, threshold: float = screens.SCREEN_THRESHOLD
) -> DataFrame:
    """Return the gold rows whose price fell by more than the threshold."""
    return screens.screen(load(spark, data_dir, "gold_days"), threshold)


GOLD_THRESHOLD_SCREEN_SQL = f"SELECT * FROM {sql.GOLD_DAYS} WHERE {sql.ON_SCREEN}"


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 gold rows as a deterministic preview of the table."""
    return screens.get_latest_rows(load(spark, data_dir, "gold_days"))


GOLD_PREVIEW_SQL = f"""
SELECT * FROM {sql.GOLD_DAYS}
ORDER BY timestamp DESC NULLS LAST, name NULLS LAST, max_range NULLS LAST, volume_sum NULLS LAST,
         delta_total_percents NULLS LAST
LIMIT 20
"""


def gold_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gold metrics by symbol and month, with subtotals for each and a grand total."""
    return market.roll_up_periods(load(spark, data_dir, "gold_days"))


GOLD_PERIOD_ROLLUP_SQL = f"""
SELECT ['symbol_month', 'symbol', 'month', 'all'][grouping(name, month) + 1] AS level, name, month,
       count(*) AS gold_rows,
       max(max_range) FILTER (isfinite(max_range)) AS max_range,
       sum(volume_sum) FILTER (isfinite(volume_sum)) AS volume_sum,
       sum(delta_total_percents) FILTER (isfinite(delta_total_percents)) AS delta_total_percents
FROM (SELECT *, date_trunc('month', timestamp)::DATE AS month FROM {sql.GOLD_DAYS})
WHERE name IS NOT NULL AND timestamp IS NOT NULL
GROUP BY CUBE (name, month)
HAVING count(*) > 0
"""


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten losers and top ten gainers."""
    return market.rank_movers(load(spark, data_dir, "gold_days"))


TOP_MOVERS_DAILY_SQL = f"""
SELECT day, if(move > 0, 'fall', 'rise') AS direction,
       row_number() OVER (PARTITION BY day, direction ORDER BY abs(move) DESC, name)::INT AS place, name, move
FROM {sql.DAILY_MOVES}
WHERE move <> 0
QUALIFY place <= 10
"""


def market_breadth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth: counts of decliners, advancers and screen hits, plus the median move."""
    return market.compute_market_breadth(load(spark, data_dir, "gold_days"))


MARKET_BREADTH_DAILY_SQL = f"""
SELECT day, count(*) AS symbols, count(*) FILTER (move > 0) AS fell, count(*) FILTER (move < 0) AS rose,
       count(*) FILTER (move = 0) AS flat, count(*) FILTER (move > 2) AS screened, median(move) AS median_move,
       sum(rose - fell) OVER (ORDER BY day)::BIGINT AS advance_line
FROM {sql.DAILY_MOVES}
GROUP BY day
"""


def move_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate move quantiles per month and overall, for choosing screen and delete thresholds."""
    return market.estimate_move_quantiles(load(spark, data_dir, "gold_days"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol-days whose volume exceeds three times the symbol's median over its previous 20 days."""
    return rolling.find_volume_spikes(load(spark, data_dir, "gold_days"))


VOLUME_SPIKES_SQL = f"""
SELECT name, day, volume, median(volume) OVER earlier AS usual_volume, volume / usual_volume AS ratio
FROM (
    SELECT name, timestamp::DATE AS day, sum(volume_sum) AS volume
    FROM {sql.GOLD_DAYS}
    WHERE name IS NOT NULL AND timestamp IS NOT NULL AND isfinite(volume_sum) AND volume_sum > 0
    GROUP BY ALL
)
WINDOW earlier AS (PARTITION BY name ORDER BY day ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND volume > 3 * usual_volume
"""


def screen_next_day_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 1.7 and 2 percent screens over one-day and five-day forward horizons."""
    return rolling.backtest_screens(load(spark, data_dir, "gold_days"))


SCREEN_NEXT_DAY_OUTCOME_SQL = f"""
WITH ahead AS (
    SELECT day, move, list(move) OVER (PARTITION BY name ORDER BY day ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS later
    FROM {sql.DAILY_MOVES}
)
SELECT date_trunc('month', day)::DATE AS month, threshold, horizon, count(*) AS signals,
       avg(list_sum(later[:horizon])) AS mean_outcome,
       count(*) FILTER (list_sum(later[:horizon]) < -0.000001) AS rebounds
FROM ahead
JOIN (VALUES (1.7), (2.0)) AS thresholds (threshold) ON move > threshold
JOIN (VALUES (1), (5)) AS horizons (horizon) ON len(later) >= horizon
GROUP BY ALL
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown from silver closing prices, to catch declines one-day screens miss."""
    return rolling.compute_max_drawdowns(load(spark, data_dir, "silver_bars"))


MAX_DRAWDOWN_SQL = """
WITH prices AS (
    SELECT name, date, avg(close) AS price
    FROM silver_bars
    WHERE name IS NOT NULL AND date IS NOT NULL AND isfinite(close) AND close > 0
    GROUP BY name, date
),
troughs AS (
    SELECT name, date AS trough_date, peak, (peak - price) / peak * 100 AS max_drawdown
    FROM (SELECT *, max(price) OVER (PARTITION BY name ORDER BY date) AS peak FROM prices)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY max_drawdown DESC, date) = 1
)
SELECT name, max_drawdown, (SELECT min(date) FROM prices WHERE name = troughs.name AND price = peak) AS peak_date,
       trough_date
FROM troughs
"""


def symbol_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the market's average daily move."""
    return market.compute_market_betas(load(spark, data_dir, "gold_days"))


SYMBOL_BETA_SQL = f"""
SELECT name, count(*) AS days,
       CASE WHEN min(market) < max(market) THEN if(min(move) = max(move), 0, regr_slope(move, market)) END AS beta,
       avg(move) - beta * avg(market) AS alpha,
       CASE WHEN min(market) < max(market) AND min(move) < max(move) THEN corr(move, market) END AS correlation
FROM (SELECT *, avg(move) OVER (PARTITION BY day) AS market FROM {sql.DAILY_MOVES})
GROUP BY name
HAVING days >= 30
"""


def watchlist_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five peers of each watchlist symbol, ranked by correlation of daily moves."""
    return market.find_most_correlated_peers(
        load(spark, data_dir, "gold_days"), load(spark, data_dir, "watchlist")
    )


def _peer_correlations_sql(symbols: str) -> str:
    return f"""(
        WITH moves AS {sql.DAILY_MOVES}
        SELECT one.name, other.name AS peer, count(*) AS shared_days, corr(one.move, other.move) AS correlation
        FROM moves AS one JOIN moves AS other ON one.day = other.day AND one.name <> other.name
        WHERE one.name IN (SELECT name FROM {symbols})
        GROUP BY ALL
        HAVING shared_days >= 60 AND min(one.move) < max(one.move) AND min(other.move) < max(other.move)
    )"""


WATCHLIST_PEERS_SQL = f"""
SELECT name, row_number() OVER (PARTITION BY name ORDER BY round(correlation, 12) DESC, peer)::INT AS place,
       peer, shared_days, correlation
FROM {_peer_correlations_sql("watchlist")}
QUALIFY place <= 5
"""


def correlated_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs by approximate search, such as share classes or one stock under two symbols."""
    return approx_correlated_pairs(load(spark, data_dir, "gold_days"), TWIN_CORRELATION)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components, using strongly correlated daily moves as edges."""
    return group_linked_symbols(
        find_correlated_pairs(load(spark, data_dir, "gold_days"), LINK_CORRELATION)
    )


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE links AS (FROM {_peer_correlations_sql("gold_days")} WHERE correlation >= {LINK_CORRELATION}),
reach AS (
    SELECT name, peer FROM links
    UNION
    SELECT reach.name, links.peer FROM reach JOIN links ON reach.peer = links.name
)
SELECT name, (SELECT count(*) FROM links WHERE name = reach.name) AS links, min(peer) AS group_name,
       count(*) AS group_size
FROM reach
GROUP BY name
"""
