"""Reference SQL, in DuckDB's dialect, for the jobs whose results plain SQL can state.

Each statement reads the tables as views named after them (``ratings``,
``saved_factors``, ...) and returns the same columns as the Spark job of the
same name. Tests run both and compare. Training from a saved start is
stated as a chain of materialized CTEs, one per component update, so the
sequential sweep is exact; runs too long for DuckDB's expression depth
(the resumed run) and the convergence stop have no entry.
"""

from __future__ import annotations

RANK = 10


def _list(expr_of_k, n: int = RANK) -> str:
    return "list_value(" + ", ".join(expr_of_k(k) for k in range(1, n + 1)) + ")"


# Grammar of a numeric CSV field, the same as the Spark parser's.
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_SPECIAL = r"[+-]?(NaN|Infinity)"

_FINAL = "(SELECT DISTINCT side, id, features FROM saved_factors WHERE model_id = 'hals-r10-final')"

_SPLIT_LINES = rf"""
WITH l AS (
  SELECT source, line_no, string_split(line, ',') AS p
  FROM rating_lines
  WHERE line_no <> 1 AND regexp_replace(line, '[ \t\r]', '', 'g') <> ''
), f AS (
  SELECT source, line_no, len(p) AS n,
         CASE WHEN len(p) >= 1 THEN regexp_replace(p[1], '^ +|[ \r]+$', '', 'g') END AS t1,
         CASE WHEN len(p) >= 2 THEN regexp_replace(p[2], '^ +|[ \r]+$', '', 'g') END AS t2,
         CASE WHEN len(p) >= 3 THEN regexp_replace(p[3], '^ +|[ \r]+$', '', 'g') END AS t3
  FROM l
), v AS (
  SELECT *,
         CASE WHEN regexp_full_match(t1, '{_DECIMAL}') OR regexp_full_match(t1, '{_SPECIAL}') THEN TRY_CAST(t1 AS DOUBLE) END AS v1,
         CASE WHEN regexp_full_match(t2, '{_DECIMAL}') OR regexp_full_match(t2, '{_SPECIAL}') THEN TRY_CAST(t2 AS DOUBLE) END AS v2,
         CASE WHEN regexp_full_match(t3, '{_DECIMAL}') OR regexp_full_match(t3, '{_SPECIAL}') THEN TRY_CAST(t3 AS DOUBLE) END AS v3
  FROM f
)
"""

# The first failing check of a split line, or null when it converts.
_REASON_CASE = """CASE WHEN n < 3 THEN 'missing_field'
         WHEN t1 = '' OR t2 = '' OR t3 = '' THEN 'empty_field'
         WHEN v1 IS NULL OR v2 IS NULL OR v3 IS NULL THEN 'not_numeric'
         WHEN NOT (isfinite(v1) AND v1 > -2147483649 AND v1 < 2147483648)
           OR NOT (isfinite(v2) AND v2 > -2147483649 AND v2 < 2147483648) THEN 'id_out_of_range'
         WHEN NOT isfinite(v3) THEN 'rating_not_finite'
    END"""

REFERENCE_SQL: dict[str, str] = {
    "customer_part_matrix": """
SELECT o.o_custkey AS "user", l.l_partkey AS item, sum(l.l_quantity)::DOUBLE AS rating
FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey
GROUP BY o.o_custkey, l.l_partkey
""",
    "matrix_shape": """
SELECT count(*)::BIGINT AS ratings, count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT movie_id)::BIGINT AS items
FROM ratings
""",
    "rating_norm": "SELECT sqrt(coalesce(sum(rating * rating), 0)) AS norm FROM ratings",
    "collapse_duplicate_pairs": """
SELECT user_id AS "user", movie_id AS item, sum(rating) AS rating, count(*)::BIGINT AS n_rows
FROM ratings GROUP BY user_id, movie_id
""",
    "ratings_by_item": """
SELECT movie_id AS item, list({'user': user_id, 'rating': rating} ORDER BY user_id, rating) AS entries, count(*)::BIGINT AS n
FROM ratings GROUP BY movie_id
""",
    "ratings_by_user": """
SELECT user_id AS "user", list({'item': movie_id, 'rating': rating} ORDER BY movie_id, rating) AS entries, count(*)::BIGINT AS n
FROM ratings GROUP BY user_id
""",
    "validate_ratings": 'SELECT user_id::INTEGER AS "user", movie_id::INTEGER AS item, rating::DOUBLE AS rating FROM ratings',
    "implicit_ratings": """
SELECT DISTINCT ON (event_id) event_id, customer_id AS "user", product_id AS item, 1.0::DOUBLE AS rating
FROM purchase_events ORDER BY event_id, arrived_at, customer_id, product_id
""",
    "purchase_matrix": """
SELECT "user", item, count(*)::DOUBLE AS rating FROM (
  SELECT DISTINCT ON (event_id) event_id, customer_id AS "user", product_id AS item
  FROM purchase_events ORDER BY event_id, arrived_at, customer_id, product_id
) GROUP BY "user", item
""",
    "doc_term_matrix": """
SELECT doc_id AS "user", term AS item, sum("count")::DOUBLE AS rating
FROM (SELECT DISTINCT doc_id, chunk, term, "count" FROM doc_terms WHERE term IS NOT NULL)
GROUP BY doc_id, term
""",
    "attach_factors": """
SELECT r.user_id, r.movie_id, r.rating::DOUBLE AS rating, f.features
FROM ratings r
JOIN (SELECT DISTINCT id, features FROM saved_factors WHERE model_id = 'hals-r10-snap' AND side = 'item') f
  ON r.movie_id = f.id
""",
    "factor_gram": f"""
WITH f AS {_FINAL}, idx AS (SELECT range AS i FROM range({RANK}))
SELECT f.side, a.i::INTEGER AS i, b.i::INTEGER AS j, sum(f.features[a.i + 1] * f.features[b.i + 1]) AS value
FROM f CROSS JOIN idx a CROSS JOIN idx b
GROUP BY f.side, a.i, b.i
""",
    "component_sums": """
WITH f AS (SELECT DISTINCT model_id, side, id, features FROM saved_factors),
e AS (SELECT model_id, side, unnest(range(1, len(features) + 1)) AS pos, unnest(features) AS v FROM f),
s AS (SELECT model_id, side, pos, sum(v) AS s FROM e GROUP BY model_id, side, pos)
SELECT model_id, side, list(s ORDER BY pos) AS sums FROM s GROUP BY model_id, side
""",
    "normalize_factors": f"""
WITH f AS {_FINAL},
e AS (SELECT unnest(range(1, {RANK} + 1)) AS pos, unnest(features) AS v FROM f WHERE side = 'user'),
s AS (SELECT pos, CASE WHEN sum(v) = 0 THEN 1.0 ELSE sum(v) END AS s FROM e GROUP BY pos),
sv AS (SELECT list(s ORDER BY pos) AS s FROM s)
SELECT f.side, f.id,
       CASE WHEN f.side = 'user' THEN list_transform(range(1, {RANK} + 1), lambda k: f.features[k] / sv.s[k])
            ELSE list_transform(range(1, {RANK} + 1), lambda k: f.features[k] * sv.s[k]) END AS features
FROM f CROSS JOIN sv
""",
    "init_factors": f"""
WITH ids AS (
  SELECT DISTINCT 'user' AS side, user_id AS id FROM ratings
  UNION ALL SELECT DISTINCT 'item' AS side, movie_id AS id FROM ratings
), draws AS (
  SELECT side, id, j, md5(concat_ws(':', '0', side, id::VARCHAR, j::VARCHAR)) AS h
  FROM ids CROSS JOIN (SELECT range AS j FROM range({RANK}))
)
SELECT side, id, list(greatest(0.0,
         sqrt(-2.0 * ln((('0x' || substr(h, 1, 8))::BIGINT + 0.5) / 4294967296.0))
         * cos(2.0 * pi() * (('0x' || substr(h, 9, 8))::BIGINT + 0.5) / 4294967296.0)) ORDER BY j) AS features
FROM draws GROUP BY side, id
""",
    "score_pairs": """
WITH f AS (SELECT DISTINCT model_id, side, id, features FROM saved_factors)
SELECT r.request_id,
       CASE WHEN w.features IS NULL OR h.features IS NULL THEN 'NaN'::DOUBLE
            ELSE list_sum(list_transform(range(1, len(w.features) + 1), lambda k: w.features[k] * h.features[k])) END AS prediction
FROM score_requests r
LEFT JOIN f w ON w.side = 'user' AND w.model_id = r.model_id AND w.id = r.user_id
LEFT JOIN f h ON h.side = 'item' AND h.model_id = r.model_id AND h.id = r.movie_id
""",
    "transform_ratings": f"""
WITH f AS {_FINAL}
SELECT r.user_id, r.movie_id, r.rating::DOUBLE AS rating, r.rated_at,
       CASE WHEN w.features IS NULL OR h.features IS NULL THEN 'NaN'::DOUBLE
            ELSE list_sum(list_transform(range(1, {RANK} + 1), lambda k: w.features[k] * h.features[k])) END AS prediction
FROM ratings r
LEFT JOIN f w ON w.side = 'user' AND w.id = r.user_id
LEFT JOIN f h ON h.side = 'item' AND h.id = r.movie_id
""",
    "residual_norm": f"""
WITH f AS {_FINAL}
SELECT sqrt(sum(pow(r.rating - list_sum(list_transform(range(1, {RANK} + 1), lambda k: w.features[k] * h.features[k])), 2))) AS residual
FROM ratings r
JOIN f w ON w.side = 'user' AND w.id = r.user_id
JOIN f h ON h.side = 'item' AND h.id = r.movie_id
""",
    "relative_error": f"""
WITH f AS {_FINAL},
e AS (
  SELECT r.rating, r.rating - list_sum(list_transform(range(1, {RANK} + 1), lambda k: w.features[k] * h.features[k])) AS d
  FROM ratings r
  JOIN f w ON w.side = 'user' AND w.id = r.user_id
  JOIN f h ON h.side = 'item' AND h.id = r.movie_id
)
SELECT sqrt(sum(rating * rating)) AS rating_norm, sqrt(sum(d * d)) AS residual_norm,
       CASE WHEN sum(rating * rating) > 0 THEN sqrt(sum(d * d)) / sqrt(sum(rating * rating)) END AS relative_error
FROM e
""",
    "full_matrix_error": f"""
WITH f AS {_FINAL},
R AS (SELECT user_id AS u, movie_id AS m, sum(rating) AS r FROM ratings GROUP BY 1, 2),
W AS (SELECT id, features FROM f WHERE side = 'user' AND id IN (SELECT u FROM R)),
H AS (SELECT id, features FROM f WHERE side = 'item' AND id IN (SELECT m FROM R)),
P AS (
  SELECT W.id AS u, H.id AS m, list_sum(list_transform(range(1, {RANK} + 1), lambda k: W.features[k] * H.features[k])) AS p
  FROM W CROSS JOIN H
),
S AS (SELECT sqrt(sum(pow(coalesce(R.r, 0) - P.p, 2))) AS full_error FROM P LEFT JOIN R USING (u, m)),
N AS (SELECT sqrt(sum(r * r)) AS r_norm FROM R)
SELECT S.full_error, N.r_norm, CASE WHEN N.r_norm > 0 THEN S.full_error / N.r_norm END AS relative_full_error
FROM S CROSS JOIN N
""",
    "factor_cross_product": f"""
WITH f AS {_FINAL},
W AS (SELECT id, features FROM f WHERE side = 'user'),
H AS (SELECT id, features FROM f WHERE side = 'item')
SELECT 'item' AS side, r.movie_id AS id, {_list(lambda k: f"sum(r.rating * W.features[{k}])")} AS c
FROM ratings r JOIN W ON W.id = r.user_id GROUP BY r.movie_id
UNION ALL
SELECT 'user' AS side, r.user_id AS id, {_list(lambda k: f"sum(r.rating * H.features[{k}])")} AS c
FROM ratings r JOIN H ON H.id = r.movie_id GROUP BY r.user_id
""",
    "parse_trial_log": f"""
WITH t AS (SELECT log_name, line_no, string_split(trim(line), ',') AS p FROM trial_log)
SELECT log_name, line_no, p[1]::INTEGER AS trial, p[2]::INTEGER AS max_iter, p[3]::BIGINT AS train_ms,
       CASE WHEN p[4] = 'NaN' THEN NULL ELSE p[4]::DOUBLE END AS relative_error
FROM t
WHERE len(p) = 4
  AND regexp_full_match(p[1], '[+-]?[0-9]+') AND regexp_full_match(p[2], '[+-]?[0-9]+')
  AND regexp_full_match(p[3], '[+-]?[0-9]+')
  AND (regexp_full_match(p[4], '{_DECIMAL}') OR p[4] = 'NaN')
""",
    "trial_log_summary": f"""
WITH t AS (SELECT log_name, line_no, string_split(trim(line), ',') AS p FROM trial_log),
r AS (
  SELECT log_name, p[2]::INTEGER AS max_iter, p[3]::BIGINT AS train_ms,
         CASE WHEN p[4] = 'NaN' THEN NULL ELSE p[4]::DOUBLE END AS relative_error
  FROM t
  WHERE len(p) = 4
    AND regexp_full_match(p[1], '[+-]?[0-9]+') AND regexp_full_match(p[2], '[+-]?[0-9]+')
    AND regexp_full_match(p[3], '[+-]?[0-9]+')
    AND (regexp_full_match(p[4], '{_DECIMAL}') OR p[4] = 'NaN')
)
SELECT s.plan_id, s.algorithm, s.dataset, r.max_iter, count(*)::BIGINT AS trials,
       median(r.train_ms::DOUBLE) AS median_train_ms, median(r.relative_error) AS median_relative_error,
       min(r.relative_error) AS best_relative_error
FROM r JOIN sweep_plans s ON s.log_name = r.log_name
GROUP BY s.plan_id, s.algorithm, s.dataset, r.max_iter
""",
    "read_ratings_csv": _SPLIT_LINES
    + """
SELECT source, line_no, v1 AS "userId", v2 AS "movieId", v3 AS rating FROM v
""",
    "rating_line_errors": _SPLIT_LINES
    + f"""
SELECT source, line_no, reason FROM (SELECT source, line_no, {_REASON_CASE} AS reason FROM v) WHERE reason IS NOT NULL
""",
    "rating_lines_typed": _SPLIT_LINES
    + f"""
SELECT source, line_no,
       CASE WHEN reason IS NULL THEN CAST(CASE WHEN v1 >= 0 THEN floor(v1) ELSE ceil(v1) END AS INTEGER) END AS "user",
       CASE WHEN reason IS NULL THEN CAST(CASE WHEN v2 >= 0 THEN floor(v2) ELSE ceil(v2) END AS INTEGER) END AS item,
       CASE WHEN reason IS NULL THEN v3 END AS rating,
       reason
FROM (SELECT *, {_REASON_CASE} AS reason FROM v)
""",
}


def half_step_sql(updated: str, model_id: str = "hals-r10-snap", rank: int = RANK, sweeps: int = 10) -> str:
    """One HALS half-step from a saved model, as a chain of materialized CTEs.

    ``updated`` is ``'item'`` (H from W) or ``'user'`` (W from H). Each CTE
    applies one component update to every row, so the chain states the
    sequential sweep exactly: component ``j`` sees the new earlier values.
    """
    key, other = ("movie_id", "user_id") if updated == "item" else ("user_id", "movie_id")
    fixed = "user" if updated == "item" else "item"
    zeros = "[" + ", ".join("0.0" for _ in range(rank)) + "]"
    saved = f"(SELECT DISTINCT side, id, features FROM saved_factors WHERE model_id = '{model_id}')"
    gram = ", ".join(f"sum(f[{i + 1}] * f[{j + 1}])" for i in range(rank) for j in range(rank))
    cross = ", ".join(f"sum(R.r * F.f[{j + 1}])" for j in range(rank))
    ctes = [
        f"R AS (SELECT user_id, movie_id, sum(rating) AS r FROM ratings GROUP BY user_id, movie_id)",
        f"F AS MATERIALIZED (SELECT o.id, coalesce(s.features, {zeros}) AS f FROM (SELECT DISTINCT {other} AS id FROM R) o "
        f"LEFT JOIN {saved} s ON s.side = '{fixed}' AND s.id = o.id)",
        f"B AS MATERIALIZED (SELECT [{gram}] AS b FROM F)",
        f"C AS MATERIALIZED (SELECT R.{key} AS id, [{cross}] AS c FROM R JOIN F ON F.id = R.{other} GROUP BY R.{key})",
        f"s0 AS MATERIALIZED (SELECT x.id, coalesce(s.features, {zeros}) AS x, coalesce(C.c, {zeros}) AS c "
        f"FROM (SELECT DISTINCT {key} AS id FROM R) x LEFT JOIN {saved} s ON s.side = '{updated}' AND s.id = x.id "
        f"LEFT JOIN C ON C.id = x.id)",
    ]
    n = 0
    for _ in range(sweeps):
        for j in range(rank):
            diag = f"b[{j * rank + j + 1}]"
            dot = " + ".join(f"b[{j * rank + m + 1}] * x[{m + 1}]" for m in range(rank))
            update = f"CASE WHEN {diag} = 0 THEN x[{j + 1}] ELSE greatest(0.0, x[{j + 1}] + (c[{j + 1}] - ({dot})) / {diag}) END"
            values = ", ".join(update if m == j else f"x[{m + 1}]" for m in range(rank))
            ctes.append(f"s{n + 1} AS MATERIALIZED (SELECT id, [{values}] AS x, c FROM s{n} CROSS JOIN B)")
            n += 1
    return "WITH " + ",\n".join(ctes) + f"\nSELECT id AS {updated}, x AS features FROM s{n}"


REFERENCE_SQL["hals_half_step"] = half_step_sql("item")
REFERENCE_SQL["hals_user_half_step"] = half_step_sql("user")


def _training_ctes(model_id: str, rank: int, rounds: int, sweeps: int) -> tuple[list[str], list[tuple[str, str]]]:
    """CTEs of whole HALS rounds from a saved start, and the (W, H) CTE names after each round (round 0 first)."""
    zeros = "[" + ", ".join("0.0" for _ in range(rank)) + "]"
    saved = f"(SELECT DISTINCT side, id, features FROM saved_factors WHERE model_id = '{model_id}')"
    ks = range(rank)
    ctes = [
        "R AS (SELECT user_id, movie_id, sum(rating) AS r FROM ratings GROUP BY user_id, movie_id)",
        f"W0 AS MATERIALIZED (SELECT o.id, coalesce(s.features, {zeros}) AS x FROM (SELECT DISTINCT user_id AS id FROM R) o "
        f"LEFT JOIN {saved} s ON s.side = 'user' AND s.id = o.id)",
        f"H0 AS MATERIALIZED (SELECT o.id, coalesce(s.features, {zeros}) AS x FROM (SELECT DISTINCT movie_id AS id FROM R) o "
        f"LEFT JOIN {saved} s ON s.side = 'item' AND s.id = o.id)",
    ]
    n = 0

    def half(x_tab: str, f_tab: str, key: str, other: str, tag: str) -> str:
        nonlocal n
        gram = ", ".join(f"sum(x[{i + 1}] * x[{j + 1}])" for i in ks for j in ks)
        cross = ", ".join(f"sum(R.r * F.x[{j + 1}])" for j in ks)
        ctes.append(f"B{tag} AS MATERIALIZED (SELECT [{gram}] AS b FROM {f_tab})")
        ctes.append(f"C{tag} AS MATERIALIZED (SELECT R.{key} AS id, [{cross}] AS c FROM R JOIN {f_tab} F ON F.id = R.{other} GROUP BY R.{key})")
        prev = f"q{n}"
        ctes.append(f"{prev} AS MATERIALIZED (SELECT X.id, X.x, coalesce(C.c, {zeros}) AS c FROM {x_tab} X LEFT JOIN C{tag} C ON C.id = X.id)")
        for _ in range(sweeps):
            for j in ks:
                diag = f"b[{j * rank + j + 1}]"
                dot = " + ".join(f"b[{j * rank + m + 1}] * x[{m + 1}]" for m in ks)
                update = f"CASE WHEN {diag} = 0 THEN x[{j + 1}] ELSE greatest(0.0, x[{j + 1}] + (c[{j + 1}] - ({dot})) / {diag}) END"
                values = ", ".join(update if m == j else f"x[{m + 1}]" for m in ks)
                n += 1
                ctes.append(f"q{n} AS MATERIALIZED (SELECT id, [{values}] AS x, c FROM {prev} CROSS JOIN B{tag})")
                prev = f"q{n}"
        n += 1
        return prev

    def rescale(x_new: str, other_tab: str, tag: str) -> tuple[str, str]:
        sums = ", ".join(f"CASE WHEN sum(x[{j + 1}]) = 0 THEN 1.0 ELSE sum(x[{j + 1}]) END" for j in ks)
        ctes.append(f"S{tag} AS MATERIALIZED (SELECT [{sums}] AS s FROM {x_new})")
        div = ", ".join(f"x[{j + 1}] / s[{j + 1}]" for j in ks)
        mul = ", ".join(f"x[{j + 1}] * s[{j + 1}]" for j in ks)
        ctes.append(f"N{tag} AS MATERIALIZED (SELECT id, [{div}] AS x FROM {x_new} CROSS JOIN S{tag})")
        ctes.append(f"M{tag} AS MATERIALIZED (SELECT id, [{mul}] AS x FROM {other_tab} CROSS JOIN S{tag})")
        return f"N{tag}", f"M{tag}"

    w, h = "W0", "H0"
    states = [(w, h)]
    for r in range(1, rounds + 1):
        h_new = half(h, w, "movie_id", "user_id", f"h{r}")
        h, w = rescale(h_new, w, f"h{r}")
        w_new = half(w, h, "user_id", "movie_id", f"w{r}")
        w, h = rescale(w_new, h, f"w{r}")
        states.append((w, h))
    return ctes, states


def training_sql(model_id: str = "hals-r4-init", rank: int = 4, rounds: int = 5, sweeps: int = 10) -> str:
    """Whole HALS rounds from a saved start, as a chain of materialized CTEs.

    Each round updates H from W, divides H's columns by their sums and
    multiplies W's by them, then updates W from H and rescales the same way;
    a zero sum counts as 1.
    """
    ctes, states = _training_ctes(model_id, rank, rounds, sweeps)
    w, h = states[-1]
    return (
        "WITH " + ",\n".join(ctes)
        + f"\nSELECT 'user' AS side, id, x AS features FROM {w} UNION ALL SELECT 'item' AS side, id, x AS features FROM {h}"
    )


def error_per_round_sql(model_id: str = "hals-r4-init", rank: int = 4, rounds: int = 8, sweeps: int = 5) -> str:
    """Input-row relative error and whole-matrix error after every round (round 0 is the start)."""
    ctes, states = _training_ctes(model_id, rank, rounds, sweeps)
    dot = " + ".join(f"W.x[{k + 1}] * H.x[{k + 1}]" for k in range(rank))
    parts = []
    for r, (w, h) in enumerate(states):
        ctes.append(
            f"E{r} AS (SELECT sqrt(sum(pow(t.rating - ({dot}), 2))) / sqrt(sum(t.rating * t.rating)) AS e "
            f"FROM ratings t JOIN {w} W ON W.id = t.user_id JOIN {h} H ON H.id = t.movie_id)"
        )
        ctes.append(
            f"G{r} AS (SELECT sqrt(sum(pow(coalesce(R.r, 0) - ({dot}), 2))) AS g "
            f"FROM {w} W CROSS JOIN {h} H LEFT JOIN R ON R.user_id = W.id AND R.movie_id = H.id)"
        )
        parts.append(f"SELECT {r}::INTEGER AS round, E{r}.e AS relative_error, G{r}.g AS full_error FROM E{r} CROSS JOIN G{r}")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL ".join(parts)


REFERENCE_SQL["hals_train_from_start"] = training_sql()
REFERENCE_SQL["error_per_round"] = error_per_round_sql()


def projected_gradient_sql(model_id: str = "hals-r10-snap", rank: int = RANK) -> str:
    """Projected gradient norm per side of a saved model restricted to the rated ids."""
    zeros = "[" + ", ".join("0.0" for _ in range(rank)) + "]"
    saved = f"(SELECT DISTINCT side, id, features FROM saved_factors WHERE model_id = '{model_id}')"
    ks = range(rank)
    gram = ", ".join(f"sum(x[{i + 1}] * x[{j + 1}])" for i in ks for j in ks)

    def side(updated: str, key: str, fixed_tab: str, other: str, x_tab: str) -> str:
        cross = ", ".join(f"sum(R.r * F.x[{j + 1}])" for j in ks)
        g = [f"({' + '.join(f'B.b[{j * rank + m + 1}] * X.x[{m + 1}]' for m in ks)}) - coalesce(C.c[{j + 1}], 0.0)" for j in ks]
        terms = " + ".join(f"CASE WHEN ({gj}) < 0 OR X.x[{j + 1}] > 0 THEN pow({gj}, 2) ELSE 0.0 END" for j, gj in enumerate(g))
        return (
            f"SELECT '{updated}' AS side, sqrt(coalesce(sum({terms}), 0.0)) AS value FROM {x_tab} X "
            f"CROSS JOIN (SELECT [{gram}] AS b FROM {fixed_tab}) B "
            f"LEFT JOIN (SELECT R.{key} AS id, [{cross}] AS c FROM R JOIN {fixed_tab} F ON F.id = R.{other} GROUP BY R.{key}) C ON C.id = X.id"
        )

    return (
        "WITH R AS (SELECT user_id, movie_id, sum(rating) AS r FROM ratings GROUP BY user_id, movie_id),\n"
        f"W AS (SELECT o.id, coalesce(s.features, {zeros}) AS x FROM (SELECT DISTINCT user_id AS id FROM R) o "
        f"LEFT JOIN {saved} s ON s.side = 'user' AND s.id = o.id),\n"
        f"H AS (SELECT o.id, coalesce(s.features, {zeros}) AS x FROM (SELECT DISTINCT movie_id AS id FROM R) o "
        f"LEFT JOIN {saved} s ON s.side = 'item' AND s.id = o.id)\n"
        + side("item", "movie_id", "W", "user_id", "H")
        + "\nUNION ALL\n"
        + side("user", "user_id", "H", "movie_id", "W")
    )


REFERENCE_SQL["projected_gradient_norm"] = projected_gradient_sql()

REFERENCE_SQL["save_load_model"] = f"SELECT side, id, features FROM {_FINAL}"

REFERENCE_SQL["merge_rating_files"] = _SPLIT_LINES + f""", t AS (
  SELECT v.*, {_REASON_CASE} AS reason, regexp_replace(string_split(r.line, ',')[4], '^ +|[ \\r]+$', '', 'g') AS t4
  FROM v JOIN rating_lines r USING (source, line_no)
), every_row AS (
  SELECT trunc(v1)::BIGINT AS user_id, trunc(v2)::BIGINT AS movie_id, v3 AS rating,
         CASE WHEN regexp_full_match(t4, '[0-9]{{1,11}}') THEN make_timestamp(t4::BIGINT * 1000000) END AS rated_at
  FROM t WHERE source NOT IN (SELECT source FROM t WHERE reason IS NOT NULL)
  UNION ALL SELECT user_id, movie_id, rating, rated_at FROM ratings
)
SELECT user_id, movie_id, rating, rated_at FROM every_row
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
"""

REFERENCE_SQL["export_doc_triplets"] = """
WITH m AS (
  SELECT doc_id, term, sum("count")::DOUBLE AS rating
  FROM (SELECT DISTINCT doc_id, chunk, term, "count" FROM doc_terms WHERE term IS NOT NULL) GROUP BY doc_id, term
)
SELECT (dense_rank() OVER (ORDER BY doc_id) - 1)::INTEGER AS "user", (dense_rank() OVER (ORDER BY term) - 1)::INTEGER AS item, rating, doc_id, term
FROM m
"""
