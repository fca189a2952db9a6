"""Strategy evaluation: matched round trips and their statistics.

A trade pairs a buy row with the same symbol's first strictly later sell row.
That is a forward as-of join, written as one descending window per symbol
(``last`` non-null sell over the rows after the current one), never as a
buy x sell product.  The strategy search finds the next sell once for each sell
set and adds up the trades of all candidates inside the tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import and_, or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.quantiles import exact_quantiles
from signalyard.functions.windows import div

LOOKAHEAD_FRAGMENTS = ("next_", "label_", "close_price", "benchmark", "volume_traded")
# Name fragments of the flag families the top-strategy screen drops: fundamentals and the
# gate built on them, EPS, market cap, buy zones, price position, MACD, runs of highs and
# lows, and divergences.
EXCLUDED_FRAGMENTS = ("funda", "gate", "eps", "large", "zone_", "above_", "macd", "higher_highs",
                      "lower_lows", "_div_")
ALWAYS = "always"


def _next_sell(keys: Sequence[str]) -> Column:
    w = (Window.partitionBy(*keys).orderBy(F.col("date").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    return F.last(F.when(F.col("_sell"), F.struct(F.col("date").alias("sell_date"),
                                                   F.col("close").alias("sell_price"))),
                  ignorenulls=True).over(w)


def match_trades(df: DataFrame, buy: Column, sell: Column) -> DataFrame:
    """Each buy row takes the symbol's earliest strictly later sell row; unmatched buys
    drop; several buys may share a sell.  ``gain = sell / buy - 1``."""
    rows = df.select("symbol", "date", "close", buy.alias("_buy"), sell.alias("_sell"))
    rows = rows.withColumn("_next", _next_sell(["symbol"]))
    return (rows.where(F.col("_buy") & F.col("_next").isNotNull())
            .select("symbol", F.col("date").alias("buy_date"), F.col("close").alias("buy_price"),
                    "_next.sell_date", "_next.sell_price")
            .withColumn("gain", div("sell_price", "buy_price") - 1))


def exclusive_trades(trades: DataFrame, strategy: str | Column) -> DataFrame:
    """Non-overlapping trades: per (symbol, sell date) the earliest buy, labelled."""
    label = F.lit(strategy) if isinstance(strategy, str) else strategy
    keys = ["strategy", "symbol", "sell_date"]
    t = trades.withColumn("strategy", label)
    best = t.groupBy(*keys).agg(F.min_by(F.struct("buy_date", "buy_price", "sell_price", "gain"),
                                         "buy_date").alias("t"))
    return best.select("strategy", "symbol", "t.buy_date", "t.buy_price", "sell_date", "t.sell_price", "t.gain")


STAT_COLUMNS = ["no_buys", "no_sells", "winners", "losers", "gain_mean", "gain_std",
                "gain_winner_mean", "gain_winner_std", "gain_loss_mean", "gain_loss_std"]


def strategy_stats(df: DataFrame, buy: Column, sell: Column) -> DataFrame:
    """Event counts, winners (gain > 0), losers (the rest) and gain moments of one
    strategy's overlapping trades; no row if a side never fires.  One window pass
    and one global aggregate."""
    rows = df.select("symbol", "date", "close", buy.alias("_buy"), sell.alias("_sell"))
    rows = rows.withColumn("_next", _next_sell(["symbol"]))
    traded = F.col("_buy") & F.col("_next").isNotNull()
    gain = F.when(traded, div("_next.sell_price", "close") - 1)
    won = traded & F.coalesce(gain > 0, F.lit(False))
    lost = traded & ~F.coalesce(gain > 0, F.lit(False))
    out = rows.agg(
        F.count_if(F.col("_buy")).alias("no_buys"), F.count_if(F.col("_sell")).alias("no_sells"),
        F.count_if(won).alias("winners"), F.count_if(lost).alias("losers"),
        F.avg(gain).alias("gain_mean"), F.stddev_samp(gain).alias("gain_std"),
        F.avg(F.when(won, gain)).alias("gain_winner_mean"), F.stddev_samp(F.when(won, gain)).alias("gain_winner_std"),
        F.avg(F.when(lost, gain)).alias("gain_loss_mean"), F.stddev_samp(F.when(lost, gain)).alias("gain_loss_std"))
    return out.where((F.col("no_buys") > 0) & (F.col("no_sells") > 0)).select(*STAT_COLUMNS)


def flag_names_ok(names: Column, fragments: Sequence[str]) -> Column:
    """True when no name in the array contains any of the fragments."""
    def contains(fragment: str):
        return lambda n: n.contains(fragment)

    cond = F.lit(True)
    for frag in fragments:
        cond = cond & ~F.exists(names, contains(frag))
    return cond


def strategy_candidates(seeds: Sequence[tuple[str, str]], flags: DataFrame) -> DataFrame:
    """Extend each seed (buy flag, sell flag) by one flag per side, ``always`` included.

    ``flags`` has a column ``flag``.  The four names must differ, sides are unordered
    sets, look-ahead names are excluded.  The flag list is folded into one array
    (bounded by the number of flag columns) and the seeds, which are parameters, into
    a literal array; exploding them is a generator, not a join.
    """
    usable = flags.select("flag").where(flag_names_ok(F.array("flag"), LOOKAHEAD_FRAGMENTS))
    pool = usable.agg(F.array_sort(F.array_distinct(
        F.array_union(F.collect_list("flag"), F.array(F.lit(ALWAYS))))).alias("pool"))
    seed_array = F.array(*[F.struct(F.lit(b).alias("buy"), F.lit(s).alias("sell")) for b, s in seeds])
    grid = pool.select(F.explode(seed_array).alias("seed"), "pool")
    grid = grid.select("seed.buy", "seed.sell", F.explode("pool").alias("x"), "pool")
    grid = grid.select("buy", "sell", "x", F.explode("pool").alias("y"))
    four = F.array("buy", "sell", "x", "y")
    grid = grid.where(F.size(F.array_distinct(four)) == 4)
    return (grid.select(F.array_sort(F.array("buy", "x")).alias("buy"),
                        F.array_sort(F.array("sell", "y")).alias("sell"))
            .where(flag_names_ok(F.array_union("buy", "sell"), LOOKAHEAD_FRAGMENTS))
            .distinct())


def _later_sales(symbol: np.ndarray, on: np.ndarray, close: np.ndarray, buy_sets: np.ndarray,
                 sell_sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The rows on which any buy set fires, which buy sets do (sets, those rows), where every sell
    set fires (sets, all rows), and per sell set the row of the symbol's next sell after those rows
    (the number of rows if there is none) and the gain up to it."""
    flags, rows = np.ascontiguousarray(on.T), len(close)
    buys, sells = (flags[sets[:, 0]] & flags[sets[:, 1]] for sets in (buy_sets, sell_sets))
    bought = np.flatnonzero(buys.any(axis=0))
    at = np.full((len(sell_sets), rows + 1), rows)
    at[:, :-1] = np.where(sells, np.arange(rows), rows)
    at = np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1][:, bought + 1]
    at = np.where(np.append(symbol, -1)[at] == symbol[bought], at, rows)
    with np.errstate(all="ignore"):
        return bought, buys[:, bought], sells, at, np.append(close, np.nan)[at] / close[bought] - 1


def _added(buys: np.ndarray, part: np.ndarray) -> np.ndarray:
    """``part`` (sell sets, rows) added up over the rows of every buy set. Counts stay exact in
    single precision, as a block has far fewer rows than 2**24."""
    kind = np.float32 if part.dtype == bool else np.float64
    return buys.astype(kind) @ part.T.astype(kind)


def round_trip_sums(symbol: np.ndarray, on: np.ndarray, close: np.ndarray, buy_sets: np.ndarray,
                    sell_sets: np.ndarray) -> np.ndarray:
    """Trades of whole symbols for every buy set with every sell set, as sums that add up over symbols.

    ``symbol`` numbers the symbols. ``on`` has a row per symbol and date, in order, and a column
    per flag; a set is two column numbers. The next sell depends only on the sell set, so it is
    found once for each. Returns an array (:data:`_SUMS`, buy sets, sell sets).
    """
    _, buys, sells, at, gain = _later_sales(symbol, on, close, buy_sets, sell_sets)
    known = np.isfinite(gain)
    gain = np.where(known, gain, 0.0)
    won = gain > 0
    sums = [won, (at < len(close)) & ~won, known, gain * won, gain**2 * won, gain * ~won, gain**2 * ~won]
    shape = (len(buy_sets), len(sell_sets))
    return np.stack([np.broadcast_to(buys.sum(axis=1)[:, None], shape), np.broadcast_to(sells.sum(axis=1), shape),
                     *[_added(buys, part) for part in sums]])


def yearly_sums(year: np.ndarray, symbol: np.ndarray, on: np.ndarray, close: np.ndarray, buy_sets: np.ndarray,
                sell_sets: np.ndarray) -> dict[int, np.ndarray]:
    """Trades of whole symbols as sums per year: those sold in the year, and those bought in it.

    Each year has an array (:data:`_YEAR_SUMS`, buy sets, sell sets).
    """
    bought, buys, _, at, gain = _later_sales(symbol, on, close, buy_sets, sell_sets)
    known = np.isfinite(gain)
    gain = np.where(known, gain, 0.0)
    sold, won = np.append(year, 0)[at], gain > 0
    found = {int(y): np.zeros((len(_YEAR_SUMS), len(buy_sets), len(sell_sets))) for y in np.unique(year)}
    for bought_in, sums in found.items():
        rows = np.flatnonzero(year[bought] == bought_in)
        by, sold_then, won_then = buys[:, rows], sold[:, rows], won[:, rows]
        for at_sum, part in enumerate([sold_then > 0, won_then, known[:, rows], gain[:, rows]], start=2):
            sums[at_sum] += _added(by, part)
        for sold_in in found:
            part = sold_then == sold_in
            if part.any():
                found[sold_in][0] += _added(by, part)
                found[sold_in][1] += _added(by, part & won_then)
    return found


_YEAR_SUMS = ["sold", "sold_won", "trades", "won", "known", "gain"]
_SUMS = ["no_buys", "no_sells", "winners", "losers", "known", "won", "won_sq", "lost", "lost_sq"]


def _whole_symbols(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of about one batch that never split a symbol, from batches sorted by symbol."""
    held = None
    for batch in batches:
        if batch.empty:
            continue
        held = batch if held is None else pd.concat([held, batch])
        last = held["symbol"] == held["symbol"].iloc[-1]
        if not last.all():
            yield held[~last]
        held = held[last]
    if held is not None:
        yield held


def _deciding_flags(sets: Sequence[tuple[str, ...]]) -> list[str]:
    """A few flags of which every set holds at least one, so that no set fires where all are off;
    none if a set is on everywhere."""
    left, chosen = [set(names) - {ALWAYS} for names in sets], []
    if not all(left):
        return []
    while left:
        counts = Counter(name for names in left for name in names)
        chosen.append(max(counts, key=lambda name: (counts[name], name)))
        left = [names for names in left if chosen[-1] not in names]
    return chosen


def _moments(name: str, n: Column, total: Column, squares: Column) -> list[Column]:
    """``{name}_mean`` and ``{name}_std`` (sample) from a count, a sum and a sum of squares."""
    spread = F.greatest(squares - total * total / F.nullif(n, F.lit(0.0)), F.lit(0.0))
    return [(total / F.nullif(n, F.lit(0.0))).alias(f"{name}_mean"),
            F.when(n > 1, F.sqrt(spread / F.nullif(n - 1, F.lit(0.0)))).alias(f"{name}_std")]


def _scored(df: DataFrame, candidates: DataFrame, flag_columns: Sequence[str], names: Sequence[str],
            score: Callable[..., dict[int, np.ndarray]]) -> tuple[DataFrame, DataFrame]:
    """The candidates by number, and their sums per ``part`` over all symbols.

    ``score`` gets the years, symbol numbers, flags and closes of whole symbols and the sets, and
    returns an array (names, buy sets, sell sets) for each part. Only rows on which a set can fire
    are shuffled: the others neither buy nor sell. Every task adds up its symbols and hands on one
    row per candidate and part, so the shuffle after it does not grow with the rows.
    """
    chosen = sorted((tuple(c.buy), tuple(c.sell)) for c in candidates.select("buy", "sell").distinct().collect())
    place = {name: i for i, name in enumerate([*flag_columns, ALWAYS])}
    buys, sells = sorted({buy for buy, _ in chosen}), sorted({sell for _, sell in chosen})
    buy_sets, sell_sets = (np.array([[place[name] for name in names] for names in sets]) for sets in (buys, sells))
    buy_at, sell_at = {buy: i for i, buy in enumerate(buys)}, {sell: i for i, sell in enumerate(sells)}
    cells = [buy_at[buy] for buy, _ in chosen], [sell_at[sell] for _, sell in chosen]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for rows in _whole_symbols(batches):
            on = np.column_stack([np.stack(rows["on"].to_numpy()).astype(bool), np.ones(len(rows), dtype=bool)])
            found = score(rows["year"].to_numpy(), pd.factorize(rows["symbol"])[0], on,
                          rows["close"].to_numpy(np.float64), buy_sets, sell_sets)
            for part, sums in found.items():
                total[part] = total[part] + sums if part in total else sums
        for part, sums in total.items():
            table = pd.DataFrame(sums[:, cells[0], cells[1]].T, columns=list(names))
            table.insert(0, "part", part)
            table.insert(0, "candidate", range(len(chosen)))
            yield table[(table[list(names)] != 0).any(axis=1)]

    fired = F.array(*[F.coalesce(F.col(name), F.lit(False)) for name in flag_columns])
    deciding = _deciding_flags([*buys, *sells])
    if deciding:
        df = df.where(reduce(or_, [F.col(name) for name in deciding]))
    rows = df.select("symbol", "date", F.year("date").alias("year"), "close", fired.alias("on")).repartition("symbol")
    sums = (rows.sortWithinPartitions("symbol", "date").select("symbol", "year", "close", "on")
            .mapInPandas(add_up, "candidate int, part int, " + ", ".join(f"{name} double" for name in names)))
    named = df.sparkSession.createDataFrame([(i, list(buy), list(sell)) for i, (buy, sell) in enumerate(chosen)],
                                            "candidate int, buy array<string>, sell array<string>")
    return named, sums


def strategy_search(df: DataFrame, candidates: DataFrame, flag_columns: Sequence[str]) -> DataFrame:
    """Match trades and score them for every candidate (buy set, sell set) in one job.

    Candidates are as many as pairs of flag columns, whatever the data.
    """
    named, sums = _scored(df, candidates, flag_columns, _SUMS, lambda _, *symbol: {0: round_trip_sums(*symbol)})
    sums = (sums.groupBy("candidate").agg(*[F.sum(name).alias(name) for name in _SUMS])
            .where((F.col("no_buys") > 0) & (F.col("no_sells") > 0)))
    c = F.col
    return named.join(sums, "candidate").select(
        "buy", "sell", *[c(name).cast("long").alias(name) for name in _SUMS[:4]],
        *_moments("gain", c("known"), c("won") + c("lost"), c("won_sq") + c("lost_sq")),
        *_moments("gain_winner", c("winners"), c("won"), c("won_sq")),
        *_moments("gain_loss", c("known") - c("winners"), c("lost"), c("lost_sq")))


def walk_forward(df: DataFrame, candidates: DataFrame, flag_columns: Sequence[str], years: Sequence[int],
                 k: int = 50, min_trades: int = 100) -> DataFrame:
    """The ``k`` candidates that had won most often before each year, and how they did in it.

    Only trades sold before the year count for the choice, of which there must be
    ``min_trades``; those bought in the year are the test. Sums per year add up, so one pass
    over the bars serves every year.
    """
    named, sums = _scored(df, candidates, flag_columns, _YEAR_SUMS, yearly_sums)
    c = F.col

    def total(name: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, c(name))), F.lit(0.0)).alias(name)

    per_year = [F.struct(F.lit(y).alias("year"), *[total(name, c("part") < y) for name in _YEAR_SUMS[:2]],
                         *[total(name, c("part") == y) for name in _YEAR_SUMS[2:]]) for y in years]
    rows = sums.groupBy("candidate").agg(F.array(*per_year).alias("years")).select("candidate", F.inline("years"))
    rows = (rows.where(c("sold") >= min_trades).withColumn("past_win_ratio", c("sold_won") / c("sold"))
            .join(named, "candidate"))
    best = Window.partitionBy("year").orderBy(F.desc("past_win_ratio"), F.desc("sold"), "buy", "sell")
    return (rows.withColumn("rank", F.row_number().over(best)).where(c("rank") <= k)
            .select("year", "rank", "buy", "sell", c("sold").cast("long").alias("past_trades"), "past_win_ratio",
                    c("trades").cast("long").alias("trades"), div("won", "trades").alias("win_ratio"),
                    div("gain", "known").alias("gain_mean")))


def winning_strategies(stats: DataFrame, k: int = 50, min_trades: int = 100) -> DataFrame:
    """The ``k`` strategies with the highest share of winners among those with enough trades."""
    trades = F.col("winners") + F.col("losers")
    return (stats.where(trades >= min_trades).orderBy(F.desc(F.col("winners") / trades), F.desc(trades), "buy", "sell")
            .limit(k))


def strategy_votes(df: DataFrame, strategies: Sequence[tuple[Sequence[str], Sequence[str]]], liquid: str) -> DataFrame:
    """Per row, how many strategies say buy (both flags, on a liquid row) and how many say sell.

    Strategies come as flag names, so their votes are plain sums over each row's flags.
    """
    def votes(sides: list[Sequence[str]], also: Column) -> Column:
        said = [F.when(reduce(and_, [F.coalesce(F.col(name), F.lit(False)) for name in side if name != ALWAYS], also), 1)
                .otherwise(0) for side in sides]
        return sum(said, F.lit(0)).cast("long")

    return df.select("symbol", "date", votes([buy for buy, _ in strategies], F.coalesce(F.col(liquid), F.lit(False))).alias("buy_votes"),
                     votes([sell for _, sell in strategies], F.lit(True)).alias("sell_votes"))


def top_strategies(stats: DataFrame, k: int = 50, min_win_ratio: float = 0.75,
                   min_winners: int = 15000,
                   fragments: Sequence[str] = EXCLUDED_FRAGMENTS) -> DataFrame:
    """Best strategies by win ratio among those with enough winners, excluding flag
    names with look-ahead or unwanted fragments; top ``k``."""
    s = stats.withColumn("win_ratio", div("winners", F.col("winners") + F.col("losers")))
    s = s.where((F.col("win_ratio") > min_win_ratio) & (F.col("winners") > min_winners)
                & flag_names_ok(F.col("buy"), [*LOOKAHEAD_FRAGMENTS, *fragments])
                & flag_names_ok(F.col("sell"), [*LOOKAHEAD_FRAGMENTS, *fragments]))
    return s.orderBy(F.col("win_ratio").desc(), F.col("buy"), F.col("sell")).limit(k)


def screen_strategies(stats: DataFrame, preset: str = "strict") -> DataFrame:
    """Screen scores with the strict or loose preset, best win ratio first."""
    s = stats.withColumns({
        "win_buys": div("winners", "no_buys"),
        "win_ratio_trades": div("winners", F.col("winners") + F.col("losers")),
        "gain_mean_sd": div("gain_mean", "gain_std"),
        "gain_win_loss": div("gain_winner_mean", F.abs("gain_loss_mean")),
    })
    if preset == "strict":
        cond = ((F.col("no_buys") > 1000) & (F.col("win_ratio_trades") > 0.9) & (F.col("win_buys") > 0.6)
                & (F.col("no_buys") < F.col("no_sells")) & (F.col("gain_mean_sd") > 0.6)
                & (F.col("gain_winner_mean") > F.abs("gain_loss_mean")))
    elif preset == "loose":
        cond = (F.col("no_buys") > 500) & (F.col("win_buys") > 0.85)
    else:
        raise ValueError(f"unknown preset {preset!r}; use 'strict' or 'loose'")
    return s.where(F.coalesce(cond, F.lit(False))).orderBy(F.col("win_ratio_trades").desc(), "buy", "sell")


def trade_distribution(trades: DataFrame) -> DataFrame:
    """Per strategy and measure (gain, holding days as buy - sell): count, mean, sd,
    min, quartiles, max and mean/sd."""
    long = trades.select("strategy", F.stack(F.lit(2), F.lit("gain"), F.col("gain"), F.lit("days"),
                                             F.datediff("buy_date", "sell_date").cast("double"))
                         .alias("measure", "value"))
    keys = ["strategy", "measure"]
    out = long.groupBy(*keys).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    out = out.join(exact_quantiles(long, keys, "value", [0.25, 0.5, 0.75], "_q"), keys, "left")
    return out.select("strategy", "measure", "count", "mean", "sd", "min",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
                      "max", F.when(F.col("sd") != 0, div("mean", "sd")).alias("mean_sd"))


def annualized_returns(trades: DataFrame) -> DataFrame:
    """Annualized return from mean gain and mean holding days, ranked by gain mean/sd."""
    days = F.datediff("sell_date", "buy_date")
    out = trades.groupBy("strategy").agg(
        F.avg("gain").alias("gain_mean"), F.stddev_samp("gain").alias("gain_sd"),
        F.avg(days).alias("days_mean"), F.stddev_samp(days).alias("days_sd"))
    out = out.withColumn("annualized", F.pow(1 + F.col("gain_mean"), div(F.lit(365.0), "days_mean")) - 1)
    w = Window.orderBy(F.desc_nulls_last(div("gain_mean", "gain_sd")), "strategy")
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def holding_histogram(trades: DataFrame, width: int = 10, bins: int = 99) -> DataFrame:
    """Trades and gain summary per strategy and holding-days bin (width-day bins up to
    ``width * bins`` days); empty bins stay with zero trades."""
    days = F.datediff("sell_date", "buy_date")
    per = (trades.withColumn("_bin", F.ceil(days / width).cast("int"))
           .where((F.col("_bin") >= 1) & (F.col("_bin") <= bins))
           .groupBy("strategy", "_bin")
           .agg(F.count(F.lit(1)).alias("trades"), F.avg("gain").alias("gain_mean"),
                F.stddev_samp("gain").alias("gain_sd")))
    grid = trades.select("strategy").distinct().select(
        "strategy", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("_bin"))
    out = grid.join(per, ["strategy", "_bin"], "left")
    return out.select("strategy", ((F.col("_bin") - 1) * width).cast("int").alias("lower"),
                      (F.col("_bin") * width).cast("int").alias("upper"),
                      F.coalesce("trades", F.lit(0)).cast("long").alias("trades"), "gain_mean", "gain_sd")


def trades_per_symbol(trades: DataFrame) -> DataFrame:
    return (trades.groupBy("strategy", "symbol").agg(F.count(F.lit(1)).alias("trades"))
            .orderBy("trades", "symbol"))


def track_record(df: DataFrame, signals: Sequence[str], horizon: int = 21,
                 win: float = 1.10, lose: float = 0.9) -> DataFrame:
    """Running per-(signal, symbol) count of successes and failures on signal rows by the
    forward return, and the win rate.  It counts the row's own outcome (look-ahead)."""
    fwd = F.col(f"next_return_{horizon}")
    pairs = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("on")) for s in signals])
    long = (df.select("symbol", "date", fwd.alias("fwd"), F.explode(pairs).alias("p"))
            .where(F.col("p.on")).select(F.col("p.signal").alias("signal"), "symbol", "date", "fwd"))
    w = Window.partitionBy("signal", "symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    long = long.withColumns({
        "successes": F.sum(F.coalesce((F.col("fwd") > win).cast("long"), F.lit(0))).over(w),
        "failures": F.sum(F.coalesce((F.col("fwd") < lose).cast("long"), F.lit(0))).over(w),
    })
    return long.select("signal", "symbol", "date", "successes", "failures",
                       F.when(F.col("successes") + F.col("failures") > 0,
                              F.col("successes") / (F.col("successes") + F.col("failures"))).alias("win_rate"))


def signal_breadth(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for f in flags:
        cond = cond & F.col(f)
    return df.where(cond).groupBy("date").agg(F.countDistinct("symbol").alias("symbols"))


def signal_coverage(df: DataFrame, flag_name: str) -> DataFrame:
    return df.groupBy("symbol").agg(F.coalesce(F.bool_or(flag_name), F.lit(False)).alias("fired"),
                                    F.min(F.when(F.col(flag_name), F.col("date"))).alias("first_fired"))


def yearly_signal_record(df: DataFrame, signal: str) -> DataFrame:
    """Per symbol, company, industry and year: signal rows and mean forward returns."""
    return (df.where(F.col(signal)).groupBy("symbol", "description", "industry", F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("signals"), F.avg("next_return_7").alias("mean_7"),
                 F.avg("next_return_14").alias("mean_14"), F.avg("next_return_21").alias("mean_21")))
