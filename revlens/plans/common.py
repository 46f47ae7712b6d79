"""SQL fragments shared by the SQL restatements of the jobs, written for DuckDB.

The queries of this package can be checked against plain SQL over the same
parquet tables, registered as views under their table names.  These fragments
restate the cleaning and enrichment rules in that SQL.
"""

CLEAN_CTE = """clean AS (
  SELECT DISTINCT ON (review_id) *
  FROM hotel_reviews
  WHERE reviewer_score BETWEEN 2.5 AND 10
)"""

# Parsed date, day count and lookups per clean review.
ENRICHED_CTE = (
    CLEAN_CTE
    + r""",
nat AS (
  SELECT DISTINCT reviewer_nationality AS v FROM clean
),
nat_hits AS (
  SELECT v, count(*) AS n, min(continent) AS continent
  FROM nat JOIN country_continents ON regexp_matches(v, '(?i)' || pattern)
  GROUP BY v
),
nat_continent AS (
  SELECT nat.v,
         coalesce(o.continent, CASE WHEN h.n = 1 THEN h.continent END) AS reviewer_continent
  FROM nat
  LEFT JOIN nat_hits h ON h.v = nat.v
  LEFT JOIN continent_overrides o ON o.name = nat.v
),
addr AS (
  SELECT DISTINCT hotel_address AS a FROM clean
),
addr_words AS (
  SELECT a, w.word, w.pos
  FROM addr, LATERAL (
    SELECT unnest(string_split(a, ' ')) AS word, generate_subscripts(string_split(a, ' '), 1) AS pos
  ) w
),
addr_city AS (
  SELECT a, arg_max(word, pos) AS hotel_city
  FROM addr_words
  WHERE word <> '' AND word IN (SELECT name FROM city_gazetteer)
  GROUP BY a
),
enriched AS (
  SELECT c.*,
         CASE WHEN regexp_full_match(trim(c.review_date, E' \t\n\r\f\x0B'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(trim(c.review_date, E' \t\n\r\f\x0B'), '%m/%d/%Y')::DATE END AS review_date_correct,
         CASE WHEN regexp_full_match(c.days_since_review, '(?s)\S+\s+.*')
                   AND regexp_full_match(regexp_extract(c.days_since_review, '^(\S+)', 1), '[0-9]+')
              THEN TRY_CAST(regexp_extract(c.days_since_review, '^(\S+)', 1) AS INTEGER) END AS n_days,
         CASE WHEN regexp_full_match(c.days_since_review, '(?s)\S+\s+.*')
              THEN regexp_extract(c.days_since_review, '(?s)^\S+\s+(.*)$', 1) END AS rest,
         nc.reviewer_continent,
         ac.hotel_city
  FROM clean c
  LEFT JOIN nat_continent nc ON nc.v = c.reviewer_nationality
  LEFT JOIN addr_city ac ON ac.a = c.hotel_address
)"""
)


def stratified_sample_sql(source: str, seed: int, p: str = "0.1") -> str:
    """SQL selecting ``(review_id, stratum, selected)`` for every row of ``source``."""
    return f"""(WITH src AS (SELECT review_id, reviewer_score FROM {source}),
br AS (SELECT list_sort(list_distinct(quantile_cont(reviewer_score, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS b FROM src),
st AS (SELECT review_id, CAST(1 + (SELECT count(*) FROM (SELECT unnest(b[2:len(b) - 1]) AS x FROM br) i
                                   WHERE src.reviewer_score > i.x) AS INTEGER) AS stratum
       FROM src),
rk AS (SELECT review_id, stratum,
              row_number() OVER (PARTITION BY stratum ORDER BY md5('{seed}:' || CAST(review_id AS VARCHAR)), review_id) AS r,
              count(*) OVER (PARTITION BY stratum) AS n
       FROM st)
SELECT review_id, stratum, r <= ceil({p} * n) AS selected FROM rk)"""


# The split of clean reviews; follows CLEAN_CTE or ENRICHED_CTE in a WITH clause.
SPLIT_BODY = f"""v AS {stratified_sample_sql('clean', 1)},
rest AS (SELECT clean.* FROM clean JOIN v USING (review_id) WHERE NOT v.selected),
t AS {stratified_sample_sql('rest', 2)},
drawn AS (
  SELECT review_id, 'validation' AS drawn_split FROM v WHERE selected
  UNION ALL SELECT review_id, CASE WHEN selected THEN 'test' ELSE 'train' END FROM t
),
dk AS (SELECT d.review_id, d.drawn_split, c.hotel_name, c.total_number_of_reviews_reviewer_has_given AS act,
              c.reviewer_nationality AS nat
       FROM drawn d JOIN clean c USING (review_id)),
drawn_train AS (SELECT * FROM dk WHERE drawn_split = 'train'),
flags AS (
  SELECT dk.review_id, dk.drawn_split,
         dk.drawn_split <> 'train' AND NOT EXISTS (SELECT 1 FROM drawn_train t WHERE t.hotel_name IS NOT DISTINCT FROM dk.hotel_name) AS missing_hotel,
         dk.drawn_split <> 'train' AND NOT EXISTS (SELECT 1 FROM drawn_train t WHERE t.act IS NOT DISTINCT FROM dk.act) AS missing_activity,
         dk.drawn_split <> 'train' AND NOT EXISTS (SELECT 1 FROM drawn_train t WHERE t.nat IS NOT DISTINCT FROM dk.nat) AS missing_nationality
  FROM dk
),
splits AS (
  SELECT *, CASE WHEN drawn_split = 'train' THEN 'train'
                 WHEN missing_hotel OR missing_activity OR missing_nationality THEN 'dropped'
                 ELSE drawn_split END AS split
  FROM flags
)"""

SPLIT_CTE = CLEAN_CTE + ",\n" + SPLIT_BODY
ENRICHED_SPLIT_CTE = ENRICHED_CTE + ",\n" + SPLIT_BODY
