"""Builders of DuckDB SQL used as independent reference answers for the
text jobs.  The SQL pairs occurrences by join (quadratic, fine for checks)
instead of the window method the jobs use."""

from __future__ import annotations

# DuckDB (RE2) form of the analyzer: one Han character, or a run of non-Han
# letters/digits.
TOKEN_RE = r"\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+"


def tokens_sql(col: str) -> str:
    return f"regexp_extract_all(lower({col}), '{TOKEN_RE}')"


def _values(terms: list[str]) -> str:
    return ", ".join(f"({i}, '{t}')" for i, t in enumerate(terms))


def bm25_sql(table: str, id_col: str, field: str, terms: list[str], slop: int | None = None) -> str:
    """SELECT id, match, score for documents holding any query term."""
    phrase = ""
    score = "m.match"
    if slop is not None:
        phrase = f""",
s AS (SELECT occ.id, q.slot, occ.pos - q.slot AS shift FROM occ JOIN q USING (term)),
his AS (SELECT DISTINCT id, shift AS hi FROM s),
lastj AS (SELECT his.id, his.hi, s.slot, max(s.shift) AS ls FROM his JOIN s ON s.id = his.id AND s.shift <= his.hi
          GROUP BY his.id, his.hi, s.slot),
win AS (SELECT id, hi, min(ls) AS lo FROM lastj GROUP BY id, hi HAVING count(*) = (SELECT count(*) FROM q)),
mw AS (SELECT id, lo, min(hi) AS hi FROM win GROUP BY id, lo),
ph AS (SELECT id, sum(1.0 / (1 + hi - lo)) AS pf FROM mw WHERE hi - lo <= {slop} GROUP BY id),
sidf AS (SELECT sum(w.idf) AS s FROM q JOIN w USING (term))"""
        score = ("m.match + coalesce((SELECT s FROM sidf) * ph.pf * 2.2 / "
                 "(ph.pf + 1.2 * (0.25 + 0.75 * m.dl / (SELECT avgdl FROM st))), 0)")
    return f"""WITH d AS (SELECT {id_col} AS id, {tokens_sql(field)} AS toks FROM {table}),
st AS (SELECT count(*)::DOUBLE AS n, avg(len(toks)) AS avgdl FROM d WHERE len(toks) > 0),
q(slot, term) AS (VALUES {_values(terms)}),
occ AS (SELECT * FROM (SELECT id, len(toks) AS dl, unnest(toks) AS term, generate_subscripts(toks, 1) - 1 AS pos
        FROM d WHERE len(toks) > 0) WHERE term IN (SELECT term FROM q)),
tf AS (SELECT id, term, count(*) AS tf, any_value(dl) AS dl FROM occ GROUP BY id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT term, ln(1 + ((SELECT n FROM st) - df + 0.5) / (df + 0.5)) AS idf FROM df),
m AS (SELECT tf.id, any_value(tf.dl) AS dl,
             sum(w.idf * tf.tf * 2.2 / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / (SELECT avgdl FROM st)))) AS match
      FROM q JOIN tf USING (term) JOIN w USING (term) GROUP BY tf.id){phrase}
SELECT m.id, m.match, {score} AS score FROM m{" LEFT JOIN ph USING (id)" if slop is not None else ""}"""


def arc_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    dlon = f"(CASE WHEN ({lon2}) - ({lon1}) > 180 THEN ({lon2}) - ({lon1}) - 360 " \
           f"WHEN ({lon2}) - ({lon1}) < -180 THEN ({lon2}) - ({lon1}) + 360 ELSE ({lon2}) - ({lon1}) END)"
    return (f"2 * 6371008.7714 * asin(least(1, sqrt(pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({dlon}) / 2), 2))))")


def plane_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    dlon = f"(CASE WHEN ({lon2}) - ({lon1}) > 180 THEN ({lon2}) - ({lon1}) - 360 " \
           f"WHEN ({lon2}) - ({lon1}) < -180 THEN ({lon2}) - ({lon1}) + 360 ELSE ({lon2}) - ({lon1}) END)"
    return (f"6371008.7714 * sqrt(pow(radians({dlon}) * cos((radians({lat1}) + radians({lat2})) / 2), 2) + "
            f"pow(radians(({lat2}) - ({lat1})), 2))")


VALID_POINT = "lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"


def mixed_ts_sql(col: str) -> str:
    """DuckDB form of the mixed date parsing: digits are epoch millis, an ISO
    date is midnight UTC, an ISO date-time needs Z or an offset."""
    b = f"trim({col})"
    return (f"CASE WHEN regexp_full_match({b}, '\\d+') THEN make_timestamp(try_cast({b} AS BIGINT) * 1000) "
            f"WHEN regexp_full_match({b}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({b}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({b}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?"
            f"(Z|[+-]\\d{{2}}:\\d{{2}})') THEN (try_cast({b} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END")
