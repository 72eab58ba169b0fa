"""K-fold cross-validation of the shrunken item + user (+ genre) models in one plan.

Refitting the model for every fold and penalty would run ``k x |grid|`` jobs
over the whole table. Instead:

1. Per film and fold, count and rating sum. The training set of fold f is
   "all folds but f", so a film's training count and sum for f are its totals
   minus fold f's share: ``m_if`` and ``c_if = (S_i - s_if) - m_if * mu_f``,
   with ``mu_f`` the training mean of fold f (k numbers, computed once). Then
   ``b_i(f, lambda) = c_if / (m_if + lambda)`` for every penalty at once. These
   per-film arrays have one row per film, so attaching them is a join against a
   film-sized table.
2. The user effect needs the sum of ``b_i(f, lambda)`` over the user's training
   rows, which subtraction cannot give. Users are dealt into blocks, and each block
   gets its rows and, once each, the fold counts and sums of the films that they rate. So a rating
   row is shuffled as a few bytes, and neither film arrays nor user sums are stored for
   every row: only squared errors per fold and penalty leave a block.
3. Users with very many rows are in no block. Their rows are expanded to the folds in
   which the user is scored, dealt into parts that are summed apart, and joined to
   their own fold's effects.

For the genre penalty the item and user effects are fixed. Per (fold, genres) the
count ``m`` of the held-out residuals, their sum ``R`` and sum of squares ``Q``
suffice: the squared error of any genre effect ``g`` is ``Q - 2 g R + m g^2``, and the
penalty grid never touches the rating rows. The training residuals that give ``g`` are
film sums less user effects times their counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerate.functions.columns import lambda_grid
from cinerate.session import materialize

PART_ROWS = 100_000  # a user's rows that are summed together
BLOCK_ROWS = 1_500_000  # rows of the users that are scored together, in one task's memory
LEAST_BLOCKS = 16
USER_GROUPS = 1 << 16
UNPACKED_AT_ONCE = 10_000
PACKED_AT_ONCE = 1_000_000  # rows that a task sorts by block together


def _lit_array(values) -> Column:
    return F.array(*[F.lit(None).cast("double") if v is None else F.lit(float(v)) for v in values])


def fold_means(data: DataFrame, k: int) -> list[float | None]:
    """Training mean of each fold (all rows outside it); k numbers."""
    rows = data.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")).collect()
    by_fold = {int(r["fold"]): (int(r["n"]), float(r["s"])) for r in rows}
    n_all = sum(n for n, _ in by_fold.values())
    s_all = sum(s for _, s in by_fold.values())
    out = []
    for f in range(1, k + 1):
        n_f, s_f = by_fold.get(f, (0, 0.0))
        out.append((s_all - s_f) / (n_all - n_f) if n_all - n_f > 0 else None)
    return out


def _dbl(value: float) -> str:
    """A SQL double literal that parses back to exactly ``value``."""
    return f"{float(value)!r}D"


def item_fold_arrays(data: DataFrame, mu: list, k: int) -> DataFrame:
    """Per film: ``m`` and ``c`` arrays over folds (training count and centred sum), and each fold's own ``n`` and ``s``.

    The fold-wise expressions are written as SQL strings over arrays, so the
    plan is built with a handful of calls however large ``k`` is.
    """
    folds = list(range(1, k + 1))
    per = (data.groupBy("item_id").pivot("fold", folds)
           .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    n_f = ", ".join(f"coalesce(`{f}_n`, 0L)" for f in folds)
    s_f = ", ".join(f"coalesce(`{f}_s`, 0.0D)" for f in folds)
    mus = ", ".join(_dbl(0.0 if v is None else v) for v in mu)
    return (per.selectExpr("item_id", f"array({n_f}) AS _na", f"array({s_f}) AS _sa")
            .selectExpr("item_id", "_na", "_sa", "aggregate(_na, 0L, (a, x) -> a + x) AS _tn",
                        "aggregate(_sa, 0.0D, (a, x) -> a + x) AS _ts")
            .selectExpr("item_id", "_na AS n_arr", "_sa AS s_arr", "transform(_na, x -> _tn - x) AS m_arr",
                        f"transform(_sa, (s, i) -> (_ts - s) - (_tn - _na[i]) * array({mus})[i]) AS c_arr"))


def _fold_rows(data: DataFrame, items: DataFrame) -> DataFrame:
    return data.select("user_id", "item_id", "rating", "fold").join(items.drop("n_arr", "s_arr"), "item_id")


def _user_parts(data: DataFrame, part_rows: int) -> DataFrame | None:
    """``(user_id, parts)`` of users with more than ``part_rows`` rows, or None if there are none.

    Only users in a group of that many rows are counted one by one.
    """
    users = data.select("user_id", F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("users"))
    large = users.groupBy("users").count().where(F.col("count") > part_rows).select("users")
    hot = materialize(users.join(F.broadcast(large), "users", "left_semi").groupBy("user_id")
                      .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > part_rows)
                      .select("user_id", F.ceil(F.col("n") / F.lit(part_rows)).cast("int").alias("parts")), "hot_users")
    return None if hot.isEmpty() else hot


def _scored_fold_expand(rows: DataFrame, data: DataFrame, mu_arr: Column, hot: DataFrame) -> DataFrame:
    """Each rating row once per *other* fold in which its user has a held-out row.

    A user effect for fold f is only ever used to score the user's own rows in
    fold f, so a training row needs expanding only to the folds its user
    appears in (at most k, usually far fewer for light users), not to all
    ``k - 1``. The per-user fold sets are built with a partial aggregate (at
    most k entries per user, whatever the user's size) and joined back. Rows of
    ``hot`` users are dealt into parts, and each part gets a copy of the fold set.
    """
    user_folds = data.groupBy("user_id").agg(F.collect_set("fold").alias("_fs"))
    rows = rows.join(hot, "user_id").withColumn(
        "part", F.pmod(F.xxhash64("item_id", "rating", "fold"), F.col("parts")).cast("int"))
    user_folds = user_folds.join(hot, "user_id").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return (rows.join(user_folds, ["user_id", "part"])
            .select("user_id", "part", "rating", "fold", "m_arr", "c_arr",
                    F.explode(F.filter("_fs", lambda f: f != F.col("fold"))).alias("f"))
            .select("user_id", "part", "rating", "f",
                    F.element_at("m_arr", F.col("f")).alias("_m"),
                    F.element_at("c_arr", F.col("f")).alias("_c"),
                    F.element_at(mu_arr, F.col("f")).alias("_mu")))


def _packed(films: DataFrame) -> DataFrame:
    """``films`` with ``n_arr`` and ``s_arr`` compressed into one column ``folds``.

    Every block gets a copy of the films that its users rate, so their size decides how much is shuffled.
    """
    others = [f for f in films.schema.fields if f.name not in ("n_arr", "s_arr")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers = np.hstack([batch.column(c).flatten().to_numpy(zero_copy_only=False)
                                     .reshape(batch.num_rows, -1).astype(np.float64) for c in ("n_arr", "s_arr")])
                # most bytes of small counts and sums are zero: put side by side, they take no room
                planes = numbers.view(np.uint8).reshape(batch.num_rows, -1, 8).transpose(0, 2, 1)
                yield pa.record_batch({f.name: batch.column(f.name) for f in others}
                                      | {"folds": pa.array([zlib.compress(film.tobytes()) for film in planes], pa.binary())})

    return films.mapInArrow(pack, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in others) + ", folds binary")


def _unpacked(folds: pa.ChunkedArray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Count and rating sum of each film in every fold, one contiguous row per fold."""
    numbers = np.empty((2 * k, len(folds)))
    for start in range(0, len(folds), UNPACKED_AT_ONCE):
        films = folds.slice(start, UNPACKED_AT_ONCE).to_pylist()
        planes = np.frombuffer(b"".join(map(zlib.decompress, films)), np.uint8).reshape(len(films), 8, 2 * k)
        numbers[:, start:start + len(films)] = np.ascontiguousarray(planes.transpose(2, 0, 1)).view(np.float64)[:, :, 0]
    return numbers[:k], numbers[k:]


def _packed_rows(rows: DataFrame) -> DataFrame:
    """``rows`` (block, user_id, item_id, rating, fold) in pieces of one block each, every other column compressed."""
    names = ["block", "user_id", "item_id", "rating", "fold"]

    def pieces(tables: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, user, item, rating, fold = (
            np.concatenate([t.column(c).to_numpy(zero_copy_only=False) for t in tables]) for c in names)
        order = np.lexsort((user, block))
        starts = np.flatnonzero(np.diff(block[order], prepend=-1))
        for own in np.split(order, starts[1:]):
            columns = [np.diff(user[own], prepend=0), item[own], rating[own].astype(np.float64), fold[own].astype(np.int64)]
            # most bytes of small numbers are zero: put side by side, they take no room
            packed = [zlib.compress(c.view(np.uint8).reshape(-1, 8).T.tobytes(), 2) for c in columns]
            yield pa.record_batch([block[own[:1]], *(pa.array([c], pa.binary()) for c in packed)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                n += batch.num_rows
            if n >= PACKED_AT_ONCE:
                yield from pieces(waiting)
                waiting, n = [], 0
        if waiting:
            yield from pieces(waiting)

    return rows.select(names).mapInArrow(pack, "block int, user_id binary, item_id binary, rating binary, fold binary")


def _unpacked_rows(pieces: pa.Table) -> tuple[np.ndarray, ...]:
    """user_id, item_id, rating and fold of all rows in these pieces."""
    def column(name: str, kind: type) -> list[np.ndarray]:
        planes = (np.frombuffer(zlib.decompress(piece), np.uint8).reshape(8, -1) for piece in pieces.column(name).to_pylist())
        return [np.empty(0, kind), *(np.ascontiguousarray(p.T).view(kind)[:, 0] for p in planes)]

    return (np.concatenate([np.cumsum(steps) for steps in column("user_id", np.int64)]),
            *(np.concatenate(column(name, kind)) for name, kind in
              (("item_id", np.int64), ("rating", np.float64), ("fold", np.int64))))


def _in_blocks(rows: DataFrame, films: DataFrame, hot: DataFrame | None,
               sums: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``sums`` of each block of users: of all their rows, and of the ``films`` among these."""
    if hot is not None:
        rows = rows.join(hot, "user_id", "left_anti")
    rows = rows.where("user_id IS NOT NULL AND item_id IS NOT NULL")
    blocks = max(LEAST_BLOCKS, -(-rows.count() // BLOCK_ROWS))
    rows = rows.select(F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int").alias("block"),
                       "user_id", "item_id", "rating", "fold")
    own_films = (rows.select(F.col("block").alias("of_block"), F.col("item_id").alias("film_id")).distinct()
                 .join(_packed(films).withColumnRenamed("item_id", "film_id"), "film_id"))
    return _packed_rows(rows).groupBy("block").cogroup(own_films.groupBy("of_block")).applyInArrow(sums, schema)


def _training_sums(films: pa.Table, mu: list) -> tuple[np.ndarray, np.ndarray]:
    """Each film's training count and centred sum, one contiguous row per fold."""
    n, s = _unpacked(films.column("folds"), len(mu))
    m = n.sum(0) - n
    return m, s.sum(0) - s - m * np.array([[v or 0.0] for v in mu])


def _block_rows(rows: pa.Table, films: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """User number, place of the film in ``films``, rating and fold (from 0) of each row with a film."""
    users, items, rating, fold = _unpacked_rows(rows)
    ids = films.column("film_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    first, end = (np.searchsorted(ids[order], items, side) for side in ("left", "right"))
    row = np.repeat(np.arange(len(items)), end - first)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(end - first) - (end - first), end - first)
    user = np.unique(users, return_inverse=True)[1]
    row_order = np.argsort(user[row], kind="stable")
    film = order[first[row] + nth][row_order]
    row = row[row_order]
    return user[row], film, rating[row], fold[row] - 1


def _fold_errors(mu: list, grid: list[float]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Per fold, the held-out rows scored in a block and their squared errors, one sum per penalty."""
    k = len(mu)

    def sums(rows: pa.Table, films: pa.Table) -> pa.Table:
        user, film, rating, fold = _block_rows(rows, films)
        m, c = _training_sums(films, mu)
        n_users = int(user.max(initial=-1)) + 1
        folds, scored, errors = [], [], []
        for f in range(k):
            held = np.flatnonzero((fold == f) & (m[f][film] > 0))
            asked = np.zeros(n_users, bool)
            asked[user[held]] = True
            train = np.flatnonzero(asked[user] & (fold != f))
            known = np.zeros(n_users, bool)
            known[user[train]] = True
            held = held[known[user[held]]]
            if not len(held):
                continue
            number = np.cumsum(known) - 1
            u, i, hu, hi = number[user[train]], film[train], number[user[held]], film[held]
            n, s = np.bincount(u), np.bincount(u, rating[train] - mu[f])
            folds.append(f + 1)
            scored.append(len(held))
            of_fold = []
            for lam in grid:
                b = np.divide(c[f], m[f] + lam, out=np.zeros(len(films)), where=m[f] > 0)
                b_u = (s - np.bincount(u, b[i])) / (n + lam)
                of_fold.append(float(np.sum((mu[f] + b[hi] + b_u[hu] - rating[held]) ** 2)))
            errors.append(of_fold)
        return pa.table({"fold": pa.array(folds, pa.int32()), "n_scored": pa.array(scored, pa.int64()),
                         "se": pa.array(errors, pa.list_(pa.float64()))})

    return sums


def _hot_user_errors(rows: DataFrame, data: DataFrame, hot: DataFrame, mu: list, grid: list[float]) -> DataFrame:
    """The same sums for users with very many rows; both tables hold theirs alone."""
    mu_arr = _lit_array(mu)
    ex = _scored_fold_expand(rows, data, mu_arr, hot)
    user_aggs = ["count(1) AS n_u", "sum(rating - _mu) AS s_u"]
    user_aggs += [f"sum(_c / (_m + {_dbl(lam)})) AS B{j}" for j, lam in enumerate(grid)]
    users = ex.groupBy("user_id", "part", F.col("f").alias("fold")).agg(*[F.expr(a) for a in user_aggs])
    sums = [c for c in users.columns if c not in ("user_id", "part", "fold")]
    users = users.groupBy("user_id", "fold").agg(*[F.sum(c).alias(c) for c in sums])
    held = (rows.withColumns({"_m": F.element_at("m_arr", F.col("fold")),
                              "_c": F.element_at("c_arr", F.col("fold")),
                              "_mu": F.element_at(mu_arr, F.col("fold"))})
            .where(F.col("_m") > 0)
            .drop("m_arr", "c_arr")
            .join(users, ["user_id", "fold"]))
    # Squared error of mu + b_i(lambda) + b_u(lambda), one sum per penalty.
    se = [f"sum(pow(_mu + _c / (_m + {_dbl(lam)}) + (s_u - B{j}) / (n_u + {_dbl(lam)}) - rating, 2))"
          for j, lam in enumerate(grid)]
    return held.groupBy("fold").agg(F.count(F.lit(1)).alias("n_scored"), F.array(*[F.expr(e) for e in se]).alias("se"))


def cv_item_user(data: DataFrame, lambdas: list[float] | None = None, k: int = 25,
                 part_rows: int = PART_ROWS) -> DataFrame:
    """Fold RMSE of the item + user model for every penalty: ``(lambda, fold, n_scored, rmse)``.

    ``data`` holds ``user_id, item_id, rating, fold``. For fold f the model is
    fitted on the other folds and scores the fold's rows whose film and user
    both occur there.
    """
    grid = lambdas if lambdas is not None else lambda_grid()
    mu = fold_means(data, k)
    # One row per film, read for blocks and for hot users: staged once.
    items = materialize(item_fold_arrays(data, mu, k), "fold_items")
    hot = _user_parts(data, part_rows)
    sums = _in_blocks(data, items.select("item_id", "n_arr", "s_arr"), hot, _fold_errors(mu, grid), "fold int, n_scored bigint, se array<double>")
    if hot is not None:
        theirs = data.join(hot, "user_id", "left_semi")
        sums = sums.unionByName(_hot_user_errors(_fold_rows(theirs, items), theirs, hot, mu, grid))
    per_fold = sums.groupBy("fold").agg(F.sum("n_scored").alias("n_scored"),
                                        *[F.sum(F.get("se", F.lit(j))).alias(f"SE{j}") for j in range(len(grid))])
    spark = data.sparkSession
    all_folds = spark.range(1, k + 1).select(F.col("id").cast("int").alias("fold"))
    per_fold = all_folds.join(per_fold, "fold", "left")
    pairs = ", ".join(f"named_struct('lambda', {_dbl(lam)}, 'sse', SE{j})" for j, lam in enumerate(grid))
    long = per_fold.selectExpr("fold", "coalesce(n_scored, 0L) AS n_scored", f"explode(array({pairs})) AS g")
    return long.select(
        F.col("g.lambda").alias("lambda"), F.col("fold").cast("int").alias("fold"),
        F.col("n_scored").cast("long").alias("n_scored"),
        F.when(F.col("n_scored") > 0, F.sqrt(F.col("g.sse") / F.col("n_scored"))).alias("rmse"))


def summarise_cv(cv: DataFrame, param: str) -> DataFrame:
    """Per parameter: mean and sample sd of non-NULL fold RMSEs, their count, and the best.

    The best is the lowest mean, ties to the smaller parameter; a parameter with
    no scored fold never wins.
    """
    per = cv.groupBy(param).agg(F.avg("rmse").alias("rmse_avg"),
                                F.stddev_samp("rmse").alias("rmse_sd"),
                                F.count("rmse").cast("int").alias("n_folds"))
    best = (per.where(F.col("rmse_avg").isNotNull())
            .orderBy(F.col("rmse_avg").asc(), F.col(param).asc())
            .limit(1).select(F.col(param).alias("_best")))
    return (per.join(best, per[param] == best["_best"], "left")
            .select(param, "rmse_avg", "rmse_sd", "n_folds",
                    F.col("_best").isNotNull().alias("is_best")))


def best_value(summary: DataFrame, param: str) -> float | None:
    """The chosen parameter of a ``summarise_cv`` table (one number to the driver)."""
    row = summary.where("is_best").select(param).first()
    return None if row is None else float(row[0])


def user_fold_effects(rows: DataFrame, mu: list, lam: float) -> DataFrame:
    """Per user: ``bu_arr``, ``b_u`` at one penalty for each fold (NULL where the user has no training row).

    ``rows`` holds user_id, rating, fold and ``b_arr``, the film's effect per fold.
    """
    aggs, effects = [], []
    for f, m in enumerate(mu, 1):
        residual = f"rating - {_dbl(m or 0.0)} - b_arr[{f - 1}]"
        aggs += [f"sum(CASE WHEN fold = {f} THEN 0.0D ELSE {residual} END) AS s{f}",
                 f"count_if(fold <> {f}) AS n{f}"]
        effects.append(f"CASE WHEN n{f} > 0 THEN s{f} / (n{f} + {_dbl(lam)}) END")
    return (rows.groupBy("user_id").agg(*[F.expr(a) for a in aggs])
            .selectExpr("user_id", f"array({', '.join(effects)}) AS bu_arr"))


def _genre_sums(mu: list, lam: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Held-out residuals and training rows' user effects of a block per genres and fold, as ``cv_genre`` sums them."""
    k = len(mu)

    def sums(rows: pa.Table, films: pa.Table) -> pa.Table:
        user, film, rating, fold = _block_rows(rows, films)
        m, c = _training_sums(films, mu)
        kinds = films.column("genres").combine_chunks().dictionary_encode(null_encoding="encode")
        present, kind = np.unique(kinds.indices.to_numpy()[film], return_inverse=True)
        size, of_folds = len(present), []
        n_rows = np.bincount(kind * k + fold, minlength=size * k).reshape(size, k)
        untrained = []  # genres without a training row have no effects, not zero
        for f in range(k):
            train = fold != f
            b = np.divide(c[f], m[f] + lam, out=np.zeros(len(films)), where=m[f] > 0)[film]
            n = np.bincount(user, train)
            residual = np.where(train, rating - (mu[f] or 0.0) - b, 0.0)
            b_u = np.divide(np.bincount(user, residual), n + lam, out=np.zeros(len(n)), where=n > 0)
            effects = np.bincount(kind, np.where(train, b_u[user], 0.0), size)
            untrained.append(n_rows.sum(1) == n_rows[:, f])
            held = np.flatnonzero(~train & (m[f][film] > 0) & (n[user] > 0))
            e0 = rating[held] - (mu[f] or 0.0) - b[held] - b_u[user[held]]
            of_folds.append([np.bincount(kind[held], w, size) for w in (None, e0, e0 ** 2)] + [effects])
        m_g, r_g, q_g, effects = (np.concatenate(column) for column in zip(*of_folds, strict=True))
        return pa.table({
            "genres": kinds.dictionary.take(pa.array(np.tile(present, k))).cast(pa.string()),
            "fold": pa.array(np.repeat(np.arange(1, k + 1), size), pa.int32()), "m": pa.array(m_g, pa.int64()),
            "R": pa.array(r_g, pa.float64()), "Q": pa.array(q_g, pa.float64()),
            "effects": pa.array(effects, pa.float64(), mask=np.concatenate(untrained))})

    return sums


def _hot_genre_sums(rows: DataFrame, mu: list, lam: float, k: int) -> DataFrame:
    """The same sums for users with very many rows; ``rows`` hold theirs alone."""
    users = materialize(user_fold_effects(rows, mu, lam), "fold_users")
    at = F.col("fold") - 1
    scored = (F.get("m_arr", at) > 0) & F.get("bu_arr", at).isNotNull()
    e0 = F.when(scored, F.col("rating") - F.get(_lit_array(mu), at) - F.get("b_arr", at) - F.get("bu_arr", at))
    sums = rows.join(users, "user_id").withColumn("e0", e0).groupBy("genres", "fold").agg(
        F.count("e0").alias("m"), F.sum("e0").alias("R"), F.sum(F.col("e0") * F.col("e0")).alias("Q"),
        F.array(*[F.expr(f"sum(coalesce(bu_arr[{f}], 0.0D))") for f in range(k)]).alias("user_sums"))
    # a row is held out in its own fold and trains all others
    own = F.col("fold") == F.col("at") + 1
    return sums.select("*", F.posexplode("user_sums").alias("at", "effects")).select(
        "genres", (F.col("at") + 1).alias("fold"), F.when(own, F.col("m")).otherwise(0).alias("m"),
        F.when(own, F.col("R")).alias("R"), F.when(own, F.col("Q")).alias("Q"), F.when(~own, F.col("effects")).alias("effects"))


def cv_genre(data: DataFrame, genres_by_item: DataFrame, lam: float,
             lambdas_g: list[float] | None = None, k: int = 25, part_rows: int = PART_ROWS) -> DataFrame:
    """Fold RMSE with a genre effect for every genre penalty: ``(lambda_g, fold, n_scored, rmse)``.

    ``data``: ``user_id, item_id, rating, fold``; ``genres_by_item``:
    ``item_id, genres`` (one row per film). Item and user effects use ``lam``;
    the genre effect is the coded form ``mean(resid) / (n_g + lambda_g)``.
    """
    grid = lambdas_g if lambdas_g is not None else lambda_grid()
    mu = fold_means(data, k)
    # One row per film with its effect in every fold. A film without training rows has none; 0 stands in for it.
    effect = f"coalesce(try_divide(c, m + {_dbl(lam)}), 0.0D)"
    films = materialize(
        item_fold_arrays(data, mu, k).join(genres_by_item.select("item_id", "genres"), "item_id", "left")
        .selectExpr("item_id", "genres", "n_arr", "s_arr", "m_arr", "c_arr", f"zip_with(m_arr, c_arr, (m, c) -> {effect}) AS b_arr"),
        "fold_films")
    # Held-out residuals, and the sum of the training rows' user effects, per genres and fold.
    hot = _user_parts(data, part_rows)
    sums = _in_blocks(data, films.select("item_id", "genres", "n_arr", "s_arr"), hot, _genre_sums(mu, lam),
                      "genres string, fold int, m bigint, R double, Q double, effects double")
    if hot is not None:
        theirs = _fold_rows(data.join(hot, "user_id", "left_semi"), films.drop("c_arr"))
        sums = sums.unionByName(_hot_genre_sums(theirs, mu, lam, k))
    held = (sums.groupBy("genres", "fold").agg(*[F.sum(c).alias(c) for c in ("m", "R", "Q", "effects")])
            .where((F.col("m") > 0) & F.col("effects").isNotNull()))
    # The training residuals of a fold are those of its films less the user effects.
    of_films = (films.selectExpr("genres", "posexplode(arrays_zip(m_arr, c_arr, b_arr)) AS (at, z)")
                .groupBy("genres", (F.col("at") + 1).alias("fold"))
                .agg(F.sum("z.m_arr").alias("n_g"), F.sum(F.expr("z.c_arr - z.m_arr * z.b_arr")).alias("residuals")))

    same = F.col("held.genres").eqNullSafe(F.col("films.genres")) & (F.col("held.fold") == F.col("films.fold"))
    joined = (held.alias("held").join(of_films.where(F.col("n_g") > 0).alias("films"), same)
              .select("held.fold", "m", "R", "Q", "n_g", (F.col("residuals") - F.col("effects")).alias("r_g")))
    with_grid = joined.withColumn("lambda_g", F.explode(F.array(*[F.lit(float(v)) for v in grid])))
    g = (F.col("r_g") / F.col("n_g")) / (F.col("n_g") + F.col("lambda_g"))
    sse = F.col("Q") - F.lit(2.0) * g * F.col("R") + F.col("m") * g * g
    per = with_grid.groupBy("lambda_g", "fold").agg(F.sum("m").alias("n_scored"), F.sum(sse).alias("sse"))
    spark = data.sparkSession
    full = (spark.range(1, k + 1).select(F.col("id").cast("int").alias("fold"))
            .withColumn("lambda_g", F.explode(F.array(*[F.lit(float(v)) for v in grid]))))
    out = full.join(per, ["lambda_g", "fold"], "left")
    n = F.coalesce(F.col("n_scored"), F.lit(0)).cast("long")
    return out.select("lambda_g", F.col("fold").cast("int").alias("fold"), n.alias("n_scored"),
                      F.when(n > 0, F.sqrt(F.greatest(F.col("sse"), F.lit(0.0)) / n)).alias("rmse"))
