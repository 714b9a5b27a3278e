"""Reference SQL (DuckDB dialect) stating what the deterministic queries return.

Each statement reads the landed tables registered as views under their own
names (case_lines, coverage_lines, landing_objects, load_checkpoint,
prediction_log) and is written independently of the Spark code, so tests
can compare the two. Decimal quotients are computed in integers with
explicit half-up rounding, because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

# Typed raw rows, staging, dimension and facts, shared by the statements below.
WAREHOUSE_CTES = """
raw_cases AS (
  SELECT entity, code, TRY_CAST(trim(year) AS INTEGER) AS year,
         COALESCE(CAST(TRY_CAST(NULLIF(trim(replace(cases, ',', '')), '') AS DECIMAL(38,0)) AS BIGINT), 0)
           AS measles_cases
  FROM case_lines
  WHERE file_path LIKE '%measles_cases_%' AND file_path LIKE '%.csv'
),
raw_coverage AS (
  SELECT entity, code, TRY_CAST(trim(year) AS INTEGER) AS year,
         upper(regexp_extract(file_path, 'measles_coverage_(mcv[12])[_.]', 1)) AS antigen,
         TRY_CAST(NULLIF(trim(replace(coverage, ',', '')), '') AS DECIMAL(38,4)) AS coverage_pct
  FROM coverage_lines
  WHERE file_path LIKE '%.csv' AND regexp_matches(file_path, 'measles_coverage_mcv[12][_.]')
),
stg_cases AS (
  SELECT upper(code) AS country_code, upper(entity) AS country_name, year,
         COALESCE(max(measles_cases), 0) AS measles_cases
  FROM raw_cases
  WHERE year > 1999 AND code IS NOT NULL AND year IS NOT NULL
  GROUP BY ALL
),
stg_coverage AS (
  SELECT upper(code) AS country_code, upper(entity) AS country_name, year,
         max(coverage_pct) FILTER (WHERE antigen = 'MCV1') AS measles_coverage_mcv1_pct,
         max(coverage_pct) FILTER (WHERE antigen = 'MCV2') AS measles_coverage_mcv2_pct,
         max(coverage_pct) FILTER (WHERE antigen = 'MCV1') AS measles_coverage_pct
  FROM raw_coverage
  WHERE year > 1999 AND code IS NOT NULL AND year IS NOT NULL
  GROUP BY ALL
),
dim AS (
  SELECT DISTINCT country_code, country_name, CAST(NULL AS VARCHAR) AS region
  FROM (SELECT country_code, country_name FROM stg_cases
        UNION ALL SELECT country_code, country_name FROM stg_coverage)
  WHERE country_code IS NOT NULL AND country_name IS NOT NULL
),
fact_cases AS (
  SELECT s.country_code, s.country_name, d.region, s.year, s.measles_cases
  FROM stg_cases s JOIN dim d USING (country_code, country_name)
),
fact_coverage AS (
  SELECT s.country_code, s.country_name, d.region, s.year, s.measles_coverage_mcv1_pct,
         s.measles_coverage_mcv2_pct, s.measles_coverage_pct
  FROM stg_coverage s JOIN dim d USING (country_code, country_name)
)
"""

# Risk mart: normalised values rounded half up to 6 places, via integer arithmetic.
RISK_CTES = WAREHOUSE_CTES + """,
risk_base AS (
  SELECT c.country_code, c.country_name, c.region, c.year,
         CAST(COALESCE(c.measles_coverage_pct, 0) AS DECIMAL(38,4)) AS measles_coverage_pct,
         CAST(COALESCE(k.measles_cases, 0) AS BIGINT) AS measles_cases
  FROM fact_coverage c LEFT JOIN (SELECT country_code, year, measles_cases FROM fact_cases) k
    USING (country_code, year)
),
risk_gap AS (
  SELECT *, CAST(greatest(0, 95 - measles_coverage_pct) AS DECIMAL(38,4)) AS coverage_gap_vs_95
  FROM risk_base
),
risk_bounds AS (
  SELECT min(coverage_gap_vs_95) AS glo, max(coverage_gap_vs_95) AS ghi,
         min(measles_cases) AS clo, max(measles_cases) AS chi
  FROM risk_gap
),
risk_norm AS (
  SELECT g.*,
    CASE WHEN b.ghi = b.glo THEN CAST(0 AS DECIMAL(7,6)) ELSE CAST(
      CAST((2 * CAST((g.coverage_gap_vs_95 - b.glo) * 10000 AS HUGEINT) * 1000000
            + CAST((b.ghi - b.glo) * 10000 AS HUGEINT))
           // (2 * CAST((b.ghi - b.glo) * 10000 AS HUGEINT)) AS DECIMAL(7,0))
      * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(7,6)) END AS norm_coverage_gap,
    CASE WHEN b.chi = b.clo THEN CAST(0 AS DECIMAL(7,6)) ELSE CAST(
      CAST((2 * CAST(g.measles_cases - b.clo AS HUGEINT) * 1000000 + CAST(b.chi - b.clo AS HUGEINT))
           // (2 * CAST(b.chi - b.clo AS HUGEINT)) AS DECIMAL(7,0))
      * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(7,6)) END AS norm_cases
  FROM risk_gap g CROSS JOIN risk_bounds b
),
risk AS (
  SELECT country_code, country_name, region, year, measles_coverage_pct, measles_cases,
         coverage_gap_vs_95, norm_coverage_gap, norm_cases, risk_score,
         CASE WHEN risk_score < 0.25 THEN 'LOW' WHEN risk_score < 0.5 THEN 'MEDIUM'
              WHEN risk_score < 0.75 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_band
  FROM (SELECT *, CAST(CAST(0.6 AS DECIMAL(2,1)) * norm_cases + CAST(0.4 AS DECIMAL(2,1)) * norm_coverage_gap
                       AS DECIMAL(8,7)) AS risk_score
        FROM risk_norm)
)
"""

# Lag features over each code's rows in a fixed order.
FEATURE_CTES = WAREHOUSE_CTES + """,
panel AS (
  SELECT k.country_code, d.country_name, k.year, COALESCE(k.measles_cases, 0) AS measles_cases,
         c.measles_coverage_mcv1_pct, c.measles_coverage_mcv2_pct
  FROM (SELECT country_code, year, measles_cases FROM fact_cases) k
  JOIN (SELECT country_code, country_name FROM dim) d USING (country_code)
  LEFT JOIN (SELECT country_code, year, measles_coverage_mcv1_pct, measles_coverage_mcv2_pct FROM fact_coverage) c
    USING (country_code, year)
),
lagged AS (
  SELECT *,
    COALESCE(lag(measles_cases) OVER w, 0) AS total_cases_prev_year,
    lag(measles_coverage_mcv1_pct) OVER w AS mcv1_prev_year,
    lag(measles_coverage_mcv2_pct) OVER w AS mcv2_prev_year,
    lead(measles_cases) OVER w AS next_cases,
    max(year) OVER (PARTITION BY country_code) AS latest_year
  FROM panel
  WINDOW w AS (PARTITION BY country_code ORDER BY year ASC NULLS FIRST, country_name ASC NULLS FIRST,
               measles_cases ASC NULLS FIRST, measles_coverage_mcv1_pct ASC NULLS FIRST,
               measles_coverage_mcv2_pct ASC NULLS FIRST)
)
"""

CLEAN_CASES = "WITH " + WAREHOUSE_CTES + "SELECT * FROM stg_cases"
CLEAN_COVERAGE = "WITH " + WAREHOUSE_CTES + "SELECT * FROM stg_coverage"
DIM_COUNTRY = "WITH " + WAREHOUSE_CTES + "SELECT * FROM dim"
FACT_CASES = "WITH " + WAREHOUSE_CTES + "SELECT * FROM fact_cases"
FACT_COVERAGE = "WITH " + WAREHOUSE_CTES + "SELECT * FROM fact_coverage"

RAW_CASES_LOAD = "WITH " + WAREHOUSE_CTES + "SELECT * FROM raw_cases"
RAW_COVERAGE_LOAD = "WITH " + WAREHOUSE_CTES + "SELECT * FROM raw_coverage"

MULTI_NAME_COUNTRIES = "WITH " + WAREHOUSE_CTES + """
SELECT country_code, CAST(count(DISTINCT country_name) AS INTEGER) AS name_count,
       list_sort(list(DISTINCT country_name)) AS names
FROM dim GROUP BY country_code HAVING count(DISTINCT country_name) >= 2
"""

UNNAMED_STAGED_ROWS = "WITH " + WAREHOUSE_CTES + """
SELECT 'cases' AS feed, country_code, year, CAST(measles_cases AS DECIMAL(38,4)) AS value
FROM stg_cases WHERE country_name IS NULL
UNION ALL
SELECT 'coverage', country_code, year, measles_coverage_mcv1_pct FROM stg_coverage WHERE country_name IS NULL
"""

COUNTRY_YEAR_RISK = "WITH " + RISK_CTES + "SELECT * FROM risk"

RISK_BAND_SUMMARY = "WITH " + RISK_CTES + """
SELECT risk_band, count(*) AS rows, count(DISTINCT country_code) AS countries,
       min(risk_score) AS min_score, max(risk_score) AS max_score
FROM risk GROUP BY risk_band
"""

HIGHEST_RISK_PER_YEAR = "WITH " + RISK_CTES + """
SELECT DISTINCT year, country_code, country_name, measles_coverage_pct, measles_cases, risk_score, risk_band
FROM risk r
WHERE risk_score = (SELECT max(risk_score) FROM risk x WHERE x.year = r.year)
"""

TOP_RISK_COUNTRIES = "WITH " + RISK_CTES + """,
d AS (SELECT DISTINCT year, country_code, country_name, measles_cases, measles_coverage_pct, risk_score, risk_band
      FROM risk)
SELECT *, CAST((SELECT count(*) FROM d x WHERE x.year = d.year AND x.risk_score > d.risk_score) + 1 AS INTEGER)
          AS rank_in_year
FROM d
WHERE (SELECT count(*) FROM d x WHERE x.year = d.year AND x.risk_score > d.risk_score) < 10
"""

COUNTRY_RISK_HISTORY = "WITH " + RISK_CTES + """
SELECT country_code, country_name, count(DISTINCT year) AS years, min(year) AS first_year,
       max(year) AS last_year, max(risk_score) AS max_risk_score,
       CASE max(CASE risk_band WHEN 'LOW' THEN 0 WHEN 'MEDIUM' THEN 1 WHEN 'HIGH' THEN 2 ELSE 3 END)
         WHEN 0 THEN 'LOW' WHEN 1 THEN 'MEDIUM' WHEN 2 THEN 'HIGH' ELSE 'CRITICAL' END AS worst_band,
       count(DISTINCT year) FILTER (WHERE risk_band = 'CRITICAL') AS critical_years
FROM risk GROUP BY country_code, country_name
"""

RISK_NORMALISATION_BOUNDS = "WITH " + RISK_CTES + """
SELECT count(*) AS rows, min(coverage_gap_vs_95) AS min_gap, max(coverage_gap_vs_95) AS max_gap,
       min(measles_cases) AS min_cases, max(measles_cases) AS max_cases,
       (SELECT min(country_code) FROM risk WHERE measles_cases = (SELECT max(measles_cases) FROM risk))
         AS max_cases_code
FROM risk
"""

COVERAGE_SHORTFALL_BY_YEAR = "WITH " + RISK_CTES + """,
d AS (SELECT DISTINCT * FROM risk)
SELECT year, count(DISTINCT (country_code, country_name)) AS rows,
       count(DISTINCT (country_code, country_name)) FILTER (WHERE coverage_gap_vs_95 > 0) AS below_target,
       avg(CAST(coverage_gap_vs_95 AS DOUBLE)) AS mean_gap
FROM d GROUP BY year
"""

RISK_TRAINING_SET = "WITH " + FEATURE_CTES + """
SELECT country_code, country_name, year, measles_cases, total_cases_prev_year, mcv1_prev_year, mcv2_prev_year,
       measles_coverage_mcv1_pct, measles_coverage_mcv2_pct,
       measles_coverage_mcv1_pct - mcv1_prev_year AS delta_mcv1,
       measles_coverage_mcv2_pct - mcv2_prev_year AS delta_mcv2,
       CASE WHEN next_cases > 500 THEN 1 ELSE 0 END AS high_risk_next_year
FROM lagged WHERE next_cases IS NOT NULL
"""

RISK_SCORING_SET = "WITH " + FEATURE_CTES + """
SELECT country_code, country_name, year, measles_cases, total_cases_prev_year, measles_coverage_mcv1_pct,
       measles_coverage_mcv2_pct, mcv1_prev_year, mcv2_prev_year,
       measles_coverage_mcv1_pct - mcv1_prev_year AS delta_mcv1,
       measles_coverage_mcv2_pct - mcv2_prev_year AS delta_mcv2
FROM lagged WHERE year = latest_year
"""

TRAINING_LABEL_BALANCE = "WITH training AS (" + RISK_TRAINING_SET + """)
SELECT year, count(*) AS rows, count(*) FILTER (WHERE high_risk_next_year = 1) AS positives,
       CAST(count(*) FILTER (WHERE high_risk_next_year = 1) AS DOUBLE) / count(*) AS positive_share
FROM training GROUP BY year
"""

COUNTRY_PANEL_GAPS = "WITH " + WAREHOUSE_CTES + """
SELECT country_code, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS years,
       max(year) - min(year) + 1 - count(DISTINCT year) AS missing_years
FROM fact_cases GROUP BY country_code
HAVING max(year) - min(year) + 1 - count(DISTINCT year) > 0
"""

NOT_NULL_CHECKS = "WITH " + RISK_CTES + """
SELECT 'stg_measles_coverage' AS table_name, 'country_code' AS column_name,
       count(*) FILTER (WHERE country_code IS NULL) AS failures FROM stg_coverage
UNION ALL SELECT 'stg_measles_coverage', 'country_name', count(*) FILTER (WHERE country_name IS NULL) FROM stg_coverage
UNION ALL SELECT 'stg_measles_cases', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM stg_cases
UNION ALL SELECT 'stg_measles_cases', 'country_name', count(*) FILTER (WHERE country_name IS NULL) FROM stg_cases
UNION ALL SELECT 'dim_country', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM dim
UNION ALL SELECT 'dim_country', 'country_name', count(*) FILTER (WHERE country_name IS NULL) FROM dim
UNION ALL SELECT 'fact_measles_coverage', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM fact_coverage
UNION ALL SELECT 'fact_measles_coverage', 'country_name', count(*) FILTER (WHERE country_name IS NULL) FROM fact_coverage
UNION ALL SELECT 'fact_measles_coverage', 'year', count(*) FILTER (WHERE year IS NULL) FROM fact_coverage
UNION ALL SELECT 'fact_measles_cases', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM fact_cases
UNION ALL SELECT 'fact_measles_cases', 'country_name', count(*) FILTER (WHERE country_name IS NULL) FROM fact_cases
UNION ALL SELECT 'fact_measles_cases', 'year', count(*) FILTER (WHERE year IS NULL) FROM fact_cases
UNION ALL SELECT 'mart_measles_country_year_risk', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM risk
UNION ALL SELECT 'mart_measles_country_year_risk', 'country_name', count(*) FILTER (WHERE country_name IS NULL) FROM risk
UNION ALL SELECT 'mart_measles_country_year_risk', 'year', count(*) FILTER (WHERE year IS NULL) FROM risk
UNION ALL SELECT 'mart_measles_country_year_risk', 'risk_score', count(*) FILTER (WHERE risk_score IS NULL) FROM risk
"""

REFERENTIAL_CHECKS = "WITH " + WAREHOUSE_CTES + """
SELECT 'fact_measles_cases' AS table_name, 'country_code' AS column_name, count(*) AS failures
FROM fact_cases f WHERE f.country_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.country_code = f.country_code)
UNION ALL
SELECT 'fact_measles_coverage', 'country_code', count(*)
FROM fact_coverage f WHERE f.country_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.country_code = f.country_code)
"""

CHECK_REPORT = "WITH nn AS (" + NOT_NULL_CHECKS + "), rf AS (" + REFERENTIAL_CHECKS + """)
SELECT table_name, column_name, 'not_null' AS check_name, failures, failures = 0 AS passed FROM nn
UNION ALL
SELECT table_name, column_name, 'relationships', failures, failures = 0 FROM rf
"""

FEED_LINE_PROFILE = """
WITH lines AS (
  SELECT file_path, 'cases' AS feed, entity, code, year, cases AS value FROM case_lines
  UNION ALL
  SELECT file_path, 'coverage', entity, code, year, coverage FROM coverage_lines
)
SELECT file_path, any_value(feed) AS feed, count(*) AS lines,
  count(*) FILTER (WHERE entity IS NULL OR trim(entity) = '') AS blank_entity,
  count(*) FILTER (WHERE code IS NULL OR trim(code) = '') AS blank_code,
  count(*) FILTER (WHERE year IS NULL OR trim(year) = '') AS blank_year,
  count(*) FILTER (WHERE value IS NULL OR trim(value) = '') AS blank_value,
  count(*) FILTER (WHERE TRY_CAST(trim(year) AS INTEGER) < 2000) AS before_2000,
  count(*) FILTER (WHERE NOT (value IS NULL OR trim(value) = '')
                   AND TRY_CAST(trim(replace(value, ',', '')) AS DECIMAL(38,4)) IS NULL) AS bad_value,
  count(*) - count(DISTINCT (entity, code, year, value)) AS repeated_lines
FROM lines GROUP BY file_path
"""

CODE_VARIANT_REPORT = """
WITH codes AS (
  SELECT upper(code) AS form FROM case_lines WHERE code IS NOT NULL
  UNION ALL
  SELECT upper(code) FROM coverage_lines WHERE code IS NOT NULL
)
SELECT trim(form, ' ') AS trimmed, list_sort(list(DISTINCT form)) AS variants, count(*) AS lines
FROM codes GROUP BY trim(form, ' ') HAVING count(DISTINCT form) >= 2
"""

FEED_FILE_ROUTING = """
SELECT path,
  CASE WHEN path LIKE '%measles_cases_%' AND path LIKE '%.csv' THEN 'cases'
       WHEN path LIKE '%.csv' AND regexp_matches(path, 'measles_coverage_mcv[12][_.]') THEN 'coverage' END AS feed,
  CASE WHEN NOT (path LIKE '%measles_cases_%' AND path LIKE '%.csv') AND path LIKE '%.csv'
            AND regexp_matches(path, 'measles_coverage_mcv[12][_.]')
       THEN upper(regexp_extract(path, 'measles_coverage_(mcv[12])[_.]', 1)) END AS antigen,
  CASE WHEN (path LIKE '%measles_cases_%' AND path LIKE '%.csv')
         OR (path LIKE '%.csv' AND regexp_matches(path, 'measles_coverage_mcv[12][_.]'))
       THEN COALESCE(NULLIF(regexp_extract(path, 'run_date=([0-9]{8})', 1), ''),
                     NULLIF(regexp_extract(path, '([0-9]{8})\\.csv$', 1), '')) END AS run_date,
  size_bytes, modified_at
FROM landing_objects
"""

LANDING_MANIFEST = "WITH routed AS (" + FEED_FILE_ROUTING + """)
SELECT feed AS dataset, run_date, list_sort(list(DISTINCT path)) AS keys
FROM routed WHERE feed IS NOT NULL GROUP BY feed, run_date
"""

RISK_SCORES_VIEW = """
SELECT prediction_id, country_code, country_name, year, model_name, scored_at,
  TRY_CAST(json_extract_string(j, '$.class') AS INTEGER) AS predicted_class,
  TRY_CAST(json_extract_string(j, '$.probability."1"') AS DOUBLE) AS prob_high_risk,
  TRY_CAST(json_extract_string(j, '$.probability."0"') AS DOUBLE) AS prob_low_risk
FROM (SELECT *, CASE WHEN json_valid(prediction) THEN CAST(prediction AS JSON) END AS j FROM prediction_log)
"""

LATEST_LOGGED_SCORES = "WITH s AS (" + RISK_SCORES_VIEW + """)
SELECT country_code, country_name, year,
  arg_max(prediction_id, (scored_at, prediction_id)) AS prediction_id,
  arg_max(model_name, (scored_at, prediction_id)) AS model_name,
  max(scored_at) AS scored_at,
  arg_max(predicted_class, (scored_at, prediction_id)) AS predicted_class,
  arg_max(prob_high_risk, (scored_at, prediction_id)) AS prob_high_risk,
  arg_max(prob_low_risk, (scored_at, prediction_id)) AS prob_low_risk,
  count(*) AS calls
FROM s WHERE predicted_class IS NOT NULL
GROUP BY country_code, country_name, year
"""

MODEL_DISAGREEMENT = "WITH s AS (" + RISK_SCORES_VIEW + """)
SELECT country_code, country_name, year, count(DISTINCT model_name) AS models, count(*) AS calls,
       avg(CASE WHEN predicted_class = 1 THEN 1.0 ELSE 0.0 END) AS high_share
FROM s WHERE predicted_class IS NOT NULL
GROUP BY country_code, country_name, year
HAVING bool_or(predicted_class = 0) AND bool_or(predicted_class = 1)
"""

MODEL_SCORE_SUMMARY = "WITH s AS (" + RISK_SCORES_VIEW + """)
SELECT model_name, count(*) AS calls, count(*) FILTER (WHERE predicted_class IS NULL) AS invalid_calls,
  avg(CASE WHEN predicted_class = 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE predicted_class IS NOT NULL)
    AS high_share,
  avg(prob_high_risk) FILTER (WHERE predicted_class IS NOT NULL) AS mean_prob_high,
  min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at
FROM s GROUP BY model_name
"""

PREDICTION_JSON_QUARANTINE = """
WITH p AS (
  SELECT prediction_id, prediction,
    CASE WHEN json_valid(prediction) THEN CAST(prediction AS JSON) END AS j
  FROM prediction_log
), f AS (
  SELECT *, json_extract_string(j, '$.class') AS cls,
    TRY_CAST(json_extract_string(j, '$.probability."0"') AS DOUBLE) AS p0,
    TRY_CAST(json_extract_string(j, '$.probability."1"') AS DOUBLE) AS p1
  FROM p
)
SELECT prediction_id, reason FROM (
  SELECT prediction_id,
    CASE WHEN prediction IS NULL THEN 'null'
         WHEN j IS NULL THEN 'unparseable'
         WHEN cls IS NULL OR p0 IS NULL OR p1 IS NULL THEN 'incomplete'
         WHEN abs(p0 + p1 - 1.0) > 1e-6 OR TRY_CAST(cls AS INTEGER) IS NULL
              OR TRY_CAST(cls AS INTEGER) NOT IN (0, 1) THEN 'inconsistent' END AS reason
  FROM f
) WHERE reason IS NOT NULL
"""

LOAD_RECONCILIATION = "WITH routed AS (" + FEED_FILE_ROUTING + """),
counts AS (
  SELECT file_path AS path, count(*) AS lines FROM
    (SELECT file_path FROM case_lines UNION ALL SELECT file_path FROM coverage_lines) GROUP BY file_path
),
landed AS (SELECT r.path, r.modified_at, c.lines FROM routed r LEFT JOIN counts c USING (path)
           WHERE r.feed IS NOT NULL),
ck AS (SELECT path, rows_loaded FROM load_checkpoint)
SELECT COALESCE(l.path, k.path) AS path,
  COALESCE(NULLIF(regexp_extract(COALESCE(l.path, k.path), 'run_date=([0-9]{8})', 1), ''),
           NULLIF(regexp_extract(COALESCE(l.path, k.path), '([0-9]{8})\\.csv$', 1), '')) AS run_date,
  CASE WHEN l.path IS NULL THEN 'missing' WHEN k.path IS NULL THEN 'pending'
       WHEN COALESCE(l.lines, 0) <> k.rows_loaded THEN 'changed' ELSE 'loaded' END AS status,
  CASE WHEN l.path IS NOT NULL THEN COALESCE(l.lines, 0) END AS lines_now,
  k.rows_loaded, l.modified_at,
  CASE WHEN l.path IS NOT NULL THEN COALESCE(
    CAST(timezone('UTC', l.modified_at) AS DATE)
      < strptime(COALESCE(NULLIF(regexp_extract(l.path, 'run_date=([0-9]{8})', 1), ''),
                          NULLIF(regexp_extract(l.path, '([0-9]{8})\\.csv$', 1), '')), '%Y%m%d')::DATE,
    false) END AS backdated
FROM landed l FULL JOIN ck k USING (path)
"""

UNSEEN_SCORING_COUNTRIES = "WITH sc AS (" + RISK_SCORING_SET + "), tr AS (" + RISK_TRAINING_SET + """)
SELECT DISTINCT country_code, country_name, year FROM sc
WHERE country_code NOT IN (SELECT country_code FROM tr)
"""

# Both feeds' raw rows with feed and file path, as the stream and incremental loads produce them.
RAW_ROWS = "WITH " + WAREHOUSE_CTES + """,
rows AS (
  SELECT 'cases' AS feed, file_path, entity, code, TRY_CAST(trim(year) AS INTEGER) AS year,
         CAST(NULL AS VARCHAR) AS antigen,
         COALESCE(CAST(TRY_CAST(NULLIF(trim(replace(cases, ',', '')), '') AS DECIMAL(38,0)) AS BIGINT), 0)
           AS measles_cases,
         CAST(NULL AS DECIMAL(38,4)) AS coverage_pct
  FROM case_lines WHERE file_path LIKE '%measles_cases_%' AND file_path LIKE '%.csv'
  UNION ALL
  SELECT 'coverage', file_path, entity, code, TRY_CAST(trim(year) AS INTEGER),
         upper(regexp_extract(file_path, 'measles_coverage_(mcv[12])[_.]', 1)),
         CAST(NULL AS BIGINT),
         TRY_CAST(NULLIF(trim(replace(coverage, ',', '')), '') AS DECIMAL(38,4))
  FROM coverage_lines
  WHERE file_path LIKE '%.csv' AND regexp_matches(file_path, 'measles_coverage_mcv[12][_.]')
)
"""

RAW_STREAM_LOAD = RAW_ROWS + "SELECT * FROM rows"

INCREMENTAL_RAW_LOAD = RAW_ROWS + """
SELECT * FROM rows WHERE file_path NOT IN (SELECT path FROM load_checkpoint)
"""

CHECKPOINT_UPDATE = "WITH routed AS (" + FEED_FILE_ROUTING + """),
counts AS (
  SELECT file_path AS path, count(*) AS lines FROM
    (SELECT file_path FROM case_lines UNION ALL SELECT file_path FROM coverage_lines) GROUP BY file_path
)
SELECT path, loaded_at, rows_loaded FROM load_checkpoint
UNION ALL
SELECT r.path, NULL AS loaded_at, COALESCE(c.lines, 0) AS rows_loaded
FROM routed r LEFT JOIN counts c USING (path)
WHERE r.feed IS NOT NULL AND r.path NOT IN (SELECT path FROM load_checkpoint)
"""

DATED_SNAPSHOT_LANDING = "WITH routed AS (" + FEED_FILE_ROUTING.replace("FROM landing_objects", """FROM (
  SELECT file_path AS path, NULL AS size_bytes, NULL AS modified_at FROM case_lines
  UNION ALL SELECT file_path, NULL, NULL FROM coverage_lines)""") + """)
SELECT feed, antigen, run_date,
  CASE WHEN feed = 'cases' THEN 'cases/measles_cases_' || run_date || '.csv'
       ELSE 'coverage/run_date=' || run_date || '/measles_coverage_' || lower(antigen) || '.csv' END AS path,
  count(*) AS lines
FROM routed WHERE feed IS NOT NULL GROUP BY ALL
"""

DOSE_ORDER_VIOLATIONS = "WITH " + WAREHOUSE_CTES + """
SELECT country_code, country_name, year, measles_coverage_mcv1_pct, measles_coverage_mcv2_pct,
       measles_coverage_mcv2_pct - measles_coverage_mcv1_pct AS excess_pct
FROM fact_coverage WHERE measles_coverage_mcv2_pct > measles_coverage_mcv1_pct
"""

# Runs are found from their ends: a run starts at an at-target year whose
# previous year is not at target, and ends at the first such year whose next
# year is not.
COVERAGE_ABOVE_TARGET_STREAKS = "WITH " + WAREHOUSE_CTES + """,
hits AS (SELECT country_code, country_name, year FROM fact_coverage WHERE measles_coverage_mcv1_pct >= 95),
starts AS (
  SELECT a.* FROM hits a WHERE NOT EXISTS (
    SELECT 1 FROM hits b WHERE b.country_code IS NOT DISTINCT FROM a.country_code
      AND b.country_name IS NOT DISTINCT FROM a.country_name AND b.year = a.year - 1)
),
ends AS (
  SELECT a.* FROM hits a WHERE NOT EXISTS (
    SELECT 1 FROM hits b WHERE b.country_code IS NOT DISTINCT FROM a.country_code
      AND b.country_name IS NOT DISTINCT FROM a.country_name AND b.year = a.year + 1)
),
runs AS (
  SELECT s.country_code, s.country_name, s.year AS first_year, min(e.year) AS last_year
  FROM starts s JOIN ends e ON e.country_code IS NOT DISTINCT FROM s.country_code
    AND e.country_name IS NOT DISTINCT FROM s.country_name AND e.year >= s.year
  GROUP BY ALL
),
best AS (
  SELECT *, last_year - first_year + 1 AS len,
    row_number() OVER (PARTITION BY country_code, country_name ORDER BY last_year - first_year DESC, first_year)
      AS rn
  FROM runs
),
per AS (
  SELECT country_code, country_name, count(measles_coverage_mcv1_pct) AS reported_years,
         count(*) FILTER (WHERE measles_coverage_mcv1_pct >= 95) AS years_at_target
  FROM fact_coverage GROUP BY ALL
)
SELECT p.country_code, p.country_name, p.reported_years, p.years_at_target,
       COALESCE(b.len, 0) AS longest_streak, b.first_year AS streak_first_year, b.last_year AS streak_last_year
FROM per p LEFT JOIN best b ON b.rn = 1 AND b.country_code IS NOT DISTINCT FROM p.country_code
  AND b.country_name IS NOT DISTINCT FROM p.country_name
"""

MODEL_DRIFT_BY_YEAR = "WITH s AS (" + RISK_SCORES_VIEW + """),
per AS (
  SELECT model_name, year, count(*) AS calls, count(predicted_class) AS valid_calls,
         count(*) FILTER (WHERE predicted_class = 1) AS high,
         avg(prob_high_risk) FILTER (WHERE predicted_class IS NOT NULL) AS mean_prob_high
  FROM s GROUP BY model_name, year
),
y AS (SELECT year, sum(high) AS h, sum(valid_calls) AS v FROM per GROUP BY year),
sh AS (
  SELECT per.*, CASE WHEN valid_calls > 0 THEN high / valid_calls END AS high_share,
         CASE WHEN y.v > 0 THEN y.h / y.v END AS all_models_high_share
  FROM per JOIN y ON y.year IS NOT DISTINCT FROM per.year
),
prev AS (
  SELECT a.model_name, a.year, max(b.year) AS prev_year
  FROM sh a JOIN sh b ON b.model_name IS NOT DISTINCT FROM a.model_name AND b.year < a.year
  GROUP BY ALL
)
SELECT sh.model_name, sh.year, sh.calls, sh.valid_calls, sh.high_share, sh.mean_prob_high,
       sh.high_share - pv.high_share AS high_share_change,
       sh.all_models_high_share, sh.high_share - sh.all_models_high_share AS gap_to_all_models
FROM sh
LEFT JOIN prev ON prev.model_name IS NOT DISTINCT FROM sh.model_name AND prev.year = sh.year
LEFT JOIN sh pv ON pv.model_name IS NOT DISTINCT FROM sh.model_name AND pv.year = prev.prev_year
"""

DOSE_DROPOUT_BY_YEAR = "WITH " + WAREHOUSE_CTES + """
SELECT year, count(*) AS countries,
       CAST(sum(measles_coverage_mcv1_pct - measles_coverage_mcv2_pct) AS DOUBLE) / count(*) AS mean_drop_pct,
       sum(CASE WHEN measles_coverage_mcv1_pct - measles_coverage_mcv2_pct >= 10 THEN 1 ELSE 0 END)
         AS countries_dropping_10_or_more,
       sum(CASE WHEN measles_coverage_mcv2_pct >= 95 THEN 1 ELSE 0 END) AS second_dose_at_target
FROM fact_coverage
WHERE measles_coverage_mcv1_pct IS NOT NULL AND measles_coverage_mcv2_pct IS NOT NULL
GROUP BY year
"""

# One row per trimmed code and year, named by the latest run date.
PANEL_CTES = RISK_CTES + """,
run_dates AS (
  SELECT trim(upper(code), ' ') AS country_code, upper(entity) AS name,
         COALESCE(NULLIF(regexp_extract(file_path, 'run_date=([0-9]{8})', 1), ''),
                  NULLIF(regexp_extract(file_path, '([0-9]{8})\\.csv$', 1), ''), '') AS run_date
  FROM (SELECT code, entity, file_path FROM case_lines UNION ALL SELECT code, entity, file_path FROM coverage_lines)
  WHERE code IS NOT NULL AND entity IS NOT NULL
),
country_names AS (
  SELECT country_code, name AS country_name FROM run_dates
  QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY run_date DESC, name) = 1
),
country_figures AS (
  SELECT trim(country_code, ' ') AS country_code, year, max(measles_cases) AS measles_cases,
         max(mcv1) AS measles_coverage_mcv1_pct, max(mcv2) AS measles_coverage_mcv2_pct
  FROM (SELECT country_code, year, measles_cases, NULL AS mcv1, NULL AS mcv2 FROM stg_cases
        UNION ALL SELECT country_code, year, NULL, measles_coverage_mcv1_pct, measles_coverage_mcv2_pct FROM stg_coverage)
  GROUP BY ALL
),
country_panel AS (
  SELECT f.country_code, n.country_name, r.region, f.year,
         (SELECT max(population) FROM country_population p WHERE p.country_code = f.country_code AND p.year = f.year) AS population,
         f.measles_cases, f.measles_coverage_mcv1_pct, f.measles_coverage_mcv2_pct
  FROM country_figures f LEFT JOIN country_names n USING (country_code) LEFT JOIN country_regions r USING (country_code)
)
"""

CONFORMED_COUNTRY_PANEL = "WITH " + PANEL_CTES + "SELECT * FROM country_panel"

REGIONAL_RISK_REPORT = "WITH " + PANEL_CTES + """,
scores AS (SELECT trim(country_code, ' ') AS country_code, year, max(risk_score) AS score FROM risk GROUP BY ALL)
SELECT region, year, count(*) AS countries, CAST(COALESCE(sum(measles_cases), 0) AS BIGINT) AS measles_cases,
  1e6 * sum(measles_cases) FILTER (WHERE population IS NOT NULL)
    / NULLIF(sum(population) FILTER (WHERE measles_cases IS NOT NULL), 0) AS incidence_per_million,
  sum(CAST(measles_coverage_mcv1_pct AS DOUBLE) * population)
    / NULLIF(sum(population) FILTER (WHERE measles_coverage_mcv1_pct IS NOT NULL), 0) AS mcv1_pct,
  sum(CAST(measles_coverage_mcv2_pct AS DOUBLE) * population)
    / NULLIF(sum(population) FILTER (WHERE measles_coverage_mcv2_pct IS NOT NULL), 0) AS mcv2_pct,
  count(*) FILTER (WHERE measles_coverage_mcv1_pct < 95) AS below_target,
  count(*) FILTER (WHERE measles_coverage_mcv1_pct IS NULL) AS no_coverage,
  sum(score) / count(score) AS mean_risk_score
FROM country_panel LEFT JOIN scores USING (country_code, year)
GROUP BY region, year
"""

COVERAGE_INCIDENCE_LAG = "WITH " + PANEL_CTES + """,
pairs AS (
  SELECT a.region, CAST(b.year - a.year AS INTEGER) AS lag, CAST(a.measles_coverage_mcv1_pct AS DOUBLE) AS x,
         ln(1 + 1e6 * b.measles_cases / b.population) AS y
  FROM country_panel a JOIN country_panel b ON a.country_code = b.country_code AND b.year BETWEEN a.year AND a.year + 3
  WHERE a.measles_coverage_mcv1_pct IS NOT NULL AND b.measles_cases IS NOT NULL AND b.population <> 0
)
SELECT region, lag, count(*) AS pairs,
  CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY region, lag
"""

REPORTED_VALUE_HISTORY = RAW_ROWS + """, dated AS (
  SELECT feed, antigen, upper(code) AS country_code, upper(entity) AS country_name, year,
         COALESCE(NULLIF(regexp_extract(file_path, 'run_date=([0-9]{8})', 1), ''),
                  NULLIF(regexp_extract(file_path, '([0-9]{8})\\.csv$', 1), '')) AS run_date,
         max(CASE WHEN feed = 'cases' THEN CAST(measles_cases AS DECIMAL(38,4)) ELSE coverage_pct END) AS value
  FROM rows WHERE year > 1999 AND code IS NOT NULL GROUP BY ALL HAVING value IS NOT NULL
),
starts AS (
  SELECT * FROM dated
  WINDOW g AS (PARTITION BY feed, antigen, country_code, country_name, year ORDER BY run_date)
  QUALIFY lag(value) OVER g IS DISTINCT FROM value
)
SELECT feed, antigen, country_code, country_name, year, CAST(row_number() OVER g AS INTEGER) AS version, value,
       run_date AS valid_from, lead(run_date) OVER g AS valid_to
FROM starts WINDOW g AS (PARTITION BY feed, antigen, country_code, country_name, year ORDER BY run_date)
"""

# Each candidate against all calls of its model.
TUNE_RISK_THRESHOLD = "WITH s AS (" + RISK_SCORES_VIEW + "), tr AS (" + RISK_TRAINING_SET + """),
labels AS (SELECT country_code, year, max(high_risk_next_year) AS label FROM tr GROUP BY ALL),
calls AS (
  SELECT model_name, prob_high_risk AS p, label FROM s JOIN labels USING (country_code, year)
  WHERE predicted_class IS NOT NULL AND prob_high_risk IS NOT NULL
),
tried AS (
  SELECT t.model_name, t.p AS threshold, count(*) FILTER (WHERE c.p >= t.p) AS flagged,
         count(*) FILTER (WHERE c.p >= t.p AND label = 1) AS hits, count(*) FILTER (WHERE c.p >= 0.5) AS half,
         count(*) FILTER (WHERE c.p >= 0.5 AND label = 1) AS half_hits, count(*) AS calls,
         count(*) FILTER (WHERE label = 1) AS positives
  FROM (SELECT DISTINCT model_name, p FROM calls) t JOIN calls c USING (model_name) GROUP BY ALL
)
SELECT model_name, threshold, hits / flagged AS precision, hits / positives AS recall,
       2 * hits / (flagged + positives) AS f1, 2 * half_hits / (half + positives) AS f1_at_half, calls, positives
FROM tried WHERE positives > 0
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1
"""

# Fields are cut out of the text one after the other: quoted up to a lone quote, else up to a comma.
STRICT_CSV_LOAD = r"""
WITH cut AS (
  SELECT file_path, list_transform(
      regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: NULLIF(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS f
  FROM (SELECT DISTINCT file_path, line_no, line FROM incoming_lines) WHERE line_no > 1
),
typed AS (
  SELECT file_path, f[1] AS entity, f[2] AS code, f[3] AS year, replace(f[4], ',', '') AS value,
         CASE WHEN regexp_matches(file_path, 'measles_cases_.*csv$') THEN 'cases'
              WHEN regexp_matches(file_path, 'measles_coverage_mcv[12][_.].*csv$') THEN 'coverage' END AS feed
  FROM cut
),
stopped AS (
  SELECT DISTINCT file_path FROM typed
  WHERE NOT regexp_full_match(year, '[0-9]+') OR NOT regexp_full_match(value, '[0-9]+(\.[0-9]+)?')
)
SELECT feed, file_path, entity, code, CAST(year AS INTEGER) AS year,
  CASE WHEN feed = 'coverage' THEN upper(regexp_extract(file_path, 'measles_coverage_(mcv[12])', 1)) END AS antigen,
  CASE WHEN feed = 'cases' THEN CAST(CAST(COALESCE(value, '0') AS DECIMAL(38,0)) AS BIGINT) END AS measles_cases,
  CASE WHEN feed = 'coverage' THEN CAST(value AS DECIMAL(38,4)) END AS coverage_pct
FROM typed WHERE feed IS NOT NULL AND file_path NOT IN (SELECT file_path FROM stopped)
"""

GAP_FILLED_PANEL = "WITH " + PANEL_CTES + """,
doses AS (
  SELECT country_code, year, 1 AS dose, CAST(measles_coverage_mcv1_pct AS DOUBLE) AS v FROM country_panel WHERE measles_coverage_mcv1_pct IS NOT NULL
  UNION ALL
  SELECT country_code, year, 2, CAST(measles_coverage_mcv2_pct AS DOUBLE) FROM country_panel WHERE measles_coverage_mcv2_pct IS NOT NULL
),
segments AS (
  SELECT *, lead(year) OVER w AS to_year, lead(v) OVER w AS to_v FROM doses WINDOW w AS (PARTITION BY country_code, dose ORDER BY year)
),
spans AS (
  SELECT country_code, any_value(country_name) AS country_name, any_value(region) AS region, unnest(range(min(year), max(year) + 1)) AS year
  FROM country_panel GROUP BY country_code
),
people AS (SELECT country_code, year, max(population) AS population FROM country_population GROUP BY ALL)
SELECT s.country_code, s.country_name, s.region, CAST(s.year AS INTEGER) AS year, p.measles_cases,
  a.v + COALESCE((a.to_v - a.v) * (s.year - a.year) / (a.to_year - a.year), 0) AS mcv1_pct,
  b.v + COALESCE((b.to_v - b.v) * (s.year - b.year) / (b.to_year - b.year), 0) AS mcv2_pct,
  n.population, COALESCE(s.year > a.year, false) AS mcv1_filled, COALESCE(s.year > b.year, false) AS mcv2_filled
FROM spans s
LEFT JOIN country_panel p ON p.country_code = s.country_code AND p.year = s.year
LEFT JOIN people n ON n.country_code = s.country_code AND n.year = s.year
LEFT JOIN segments a ON a.country_code = s.country_code AND a.dose = 1 AND (a.year = s.year OR a.year < s.year AND s.year < a.to_year)
LEFT JOIN segments b ON b.country_code = s.country_code AND b.dose = 2 AND (b.year = s.year OR b.year < s.year AND s.year < b.to_year)
"""

EPIDEMIOLOGICAL_FEATURES = "WITH " + PANEL_CTES + """,
known AS (SELECT *, CASE WHEN population > 0 THEN 1e6 * measles_cases / population END AS incidence FROM country_panel)
SELECT k.country_code, k.year, k.population, k.incidence,
  (SELECT avg(o.incidence) FROM known o WHERE o.country_code = k.country_code AND o.year BETWEEN k.year - 4 AND k.year) AS incidence_5y,
  (SELECT avg(CAST(o.measles_coverage_mcv1_pct AS DOUBLE)) FROM known o
   WHERE o.country_code = k.country_code AND o.year BETWEEN k.year - 4 AND k.year) AS mcv1_5y,
  (SELECT 1e6 * sum(o.measles_cases) / sum(o.population) FROM known o
   WHERE o.region = k.region AND o.year = k.year AND o.country_code <> k.country_code AND o.incidence IS NOT NULL) AS region_incidence,
  CAST(k.year - (SELECT max(o.year) FROM known o
   WHERE o.country_code = k.country_code AND o.year <= k.year AND o.measles_cases > 500) AS INTEGER) AS years_since_outbreak,
  (SELECT CAST(max(o.measles_cases) > 500 AS INTEGER) FROM known o WHERE o.country_code = k.country_code AND o.year = k.year + 1) AS high_risk_next_year
FROM known k
"""

CAMPAIGN_PRIORITIES = "WITH " + PANEL_CTES + """,
latest AS (
  SELECT * FROM country_panel WHERE population IS NOT NULL AND measles_coverage_mcv1_pct IS NOT NULL
  QUALIFY year = max(year) OVER (PARTITION BY country_code)
),
gaps AS (
  SELECT country_code, country_name, region, year, population, measles_coverage_mcv1_pct,
         CAST(CAST(population * CAST((95 - measles_coverage_mcv1_pct) * 10000 AS HUGEINT) AS DECIMAL(32,0))
              * CAST(0.000001 AS DECIMAL(6,6)) AS DECIMAL(38,6)) AS shortfall
  FROM latest WHERE measles_coverage_mcv1_pct < 95 AND population > 0
)
SELECT *, row_number() OVER w AS priority,
  row_number() OVER (PARTITION BY region ORDER BY shortfall DESC, country_code) AS region_priority,
  CAST(sum(shortfall) OVER (ORDER BY shortfall DESC, country_code ROWS UNBOUNDED PRECEDING) AS DOUBLE)
    / CAST(sum(shortfall) OVER () AS DOUBLE) AS cumulative_share
FROM gaps WINDOW w AS (ORDER BY shortfall DESC, country_code)
"""

# The closest rising function at a value is the largest, over all starts up to it, of the smallest mean over all ends from it.
CALIBRATE_RISK_PROBABILITIES = "WITH s AS (" + RISK_SCORES_VIEW + "), tr AS (" + RISK_TRAINING_SET + """),
labels AS (SELECT country_code, year, max(high_risk_next_year) AS label FROM tr GROUP BY ALL),
given AS (
  SELECT model_name, prob_high_risk AS p, count(*) AS n, count(*) FILTER (WHERE label = 1) AS hits
  FROM s JOIN labels USING (country_code, year)
  WHERE predicted_class IS NOT NULL AND prob_high_risk IS NOT NULL GROUP BY ALL
),
sums AS (
  SELECT *, sum(n) OVER w AS all_n, sum(hits) OVER w AS all_hits FROM given
  WINDOW w AS (PARTITION BY model_name ORDER BY p)
),
ends AS (
  SELECT a.model_name, a.p AS start, b.p, min((b.all_hits - a.all_hits + a.hits) / (b.all_n - a.all_n + a.n))
    OVER (PARTITION BY a.model_name, a.p ORDER BY b.p DESC) AS least
  FROM sums a JOIN sums b ON a.model_name = b.model_name AND a.p <= b.p
),
fitted AS (SELECT model_name, p, max(least) AS calibrated FROM ends GROUP BY ALL)
SELECT model_name, min(p) AS from_prob, max(p) AS to_prob, CAST(sum(n) AS BIGINT) AS calls,
       CAST(sum(hits) AS BIGINT) AS positives, calibrated
FROM fitted JOIN given USING (model_name, p) GROUP BY model_name, calibrated
"""

DELIVERY_DRY_RUN = "WITH added AS (" + STRICT_CSV_LOAD + "), risk_before AS (WITH " + RISK_CTES + """SELECT * FROM risk),
risk_after AS (WITH case_lines AS (
  SELECT file_path, entity, code, year, cases FROM main.case_lines
  UNION ALL SELECT file_path, entity, code, CAST(year AS VARCHAR), CAST(measles_cases AS VARCHAR) FROM added WHERE feed = 'cases'
), coverage_lines AS (
  SELECT file_path, entity, code, year, coverage FROM main.coverage_lines
  UNION ALL SELECT file_path, entity, code, CAST(year AS VARCHAR), CAST(coverage_pct AS VARCHAR) FROM added WHERE feed = 'coverage'
), """ + RISK_CTES + """SELECT * FROM risk),
b AS (SELECT country_code, year, max(risk_score) AS score, arg_max(risk_band, risk_score) AS band,
             list_sort(list(DISTINCT (measles_coverage_pct, measles_cases))) AS figures FROM risk_before GROUP BY ALL),
a AS (SELECT country_code, year, max(risk_score) AS score, arg_max(risk_band, risk_score) AS band,
             list_sort(list(DISTINCT (measles_coverage_pct, measles_cases))) AS figures FROM risk_after GROUP BY ALL)
SELECT a.country_code, a.year, b.score AS score_before, b.band AS band_before, a.score AS score_after, a.band AS band_after,
       a.figures IS DISTINCT FROM b.figures AS own_data_changed
FROM a LEFT JOIN b ON a.country_code = b.country_code AND a.year = b.year WHERE a.band IS DISTINCT FROM b.band
"""

SCORING_INPUT_AUDIT = RAW_ROWS + """,
dated AS (
  SELECT upper(code) AS code, year, antigen, measles_cases, coverage_pct,
         COALESCE(NULLIF(regexp_extract(file_path, 'run_date=([0-9]{8})', 1), ''),
                  NULLIF(regexp_extract(file_path, '([0-9]{8})\\.csv$', 1), ''), '99999999') AS run_date
  FROM rows WHERE year > 1999 AND code IS NOT NULL
),
calls AS (SELECT *, strftime(timezone('UTC', scored_at), '%Y%m%d') AS day, row_number() OVER () AS call FROM prediction_log),
figures AS (
  SELECT call, max(measles_cases) FILTER (WHERE run_date <= day) AS cases_then, max(measles_cases) AS cases_now,
    max(coverage_pct) FILTER (WHERE antigen = 'MCV1' AND run_date <= day) AS mcv1_then,
    max(coverage_pct) FILTER (WHERE antigen = 'MCV1') AS mcv1_now,
    max(coverage_pct) FILTER (WHERE antigen = 'MCV2' AND run_date <= day) AS mcv2_then,
    max(coverage_pct) FILTER (WHERE antigen = 'MCV2') AS mcv2_now
  FROM calls c JOIN dated d ON d.code = c.country_code AND d.year = c.year GROUP BY call
)
SELECT prediction_id, model_name, country_code, year, f.* EXCLUDE (call),
  cases_then IS DISTINCT FROM cases_now OR mcv1_then IS DISTINCT FROM mcv1_now OR mcv2_then IS DISTINCT FROM mcv2_now AS changed
FROM calls LEFT JOIN figures f USING (call)
"""

# The checked tables once for every run date, each from the lines of that date and earlier ones.
QUALITY_HISTORY = RAW_ROWS + """,
lines AS (
  SELECT feed, upper(code) AS country_code, upper(entity) AS country_name, year,
         COALESCE(NULLIF(regexp_extract(file_path, 'run_date=([0-9]{8})', 1), ''),
                  NULLIF(regexp_extract(file_path, '([0-9]{8})\\.csv$', 1), ''), '99999999') AS d
  FROM rows
),
dates AS (SELECT DISTINCT d FROM lines),
staged AS (
  SELECT DISTINCT t.d, feed, country_code, country_name, year FROM lines l JOIN dates t ON l.d <= t.d
  WHERE year > 1999 AND country_code IS NOT NULL
),
members AS (SELECT DISTINCT d, country_code, country_name FROM staged WHERE country_name IS NOT NULL),
facts AS (SELECT s.* FROM staged s JOIN members USING (d, country_code, country_name)),
checked AS (
  SELECT CASE feed WHEN 'cases' THEN 'stg_measles_cases' ELSE 'stg_measles_coverage' END AS table_name, d, country_code, country_name, year FROM staged
  UNION ALL SELECT 'dim_country', *, NULL FROM members
  UNION ALL SELECT 'fact_measles_' || feed, d, country_code, country_name, year FROM facts
  UNION ALL SELECT 'mart_measles_country_year_risk', c.d, c.country_code, c.country_name, c.year
  FROM (SELECT * FROM facts WHERE feed = 'coverage') c LEFT JOIN (SELECT * FROM facts WHERE feed = 'cases') k
    ON k.d = c.d AND k.country_code = c.country_code AND k.year = c.year
),
report AS (""" + CHECK_REPORT + """),
counted AS (
  SELECT t.d, r.table_name, r.column_name, r.check_name, count(x.d) AS checked_rows,
    count(x.d) FILTER (WHERE r.check_name = 'not_null' AND CASE r.column_name WHEN 'country_code' THEN x.country_code IS NULL
      WHEN 'country_name' THEN x.country_name IS NULL WHEN 'year' THEN x.year IS NULL ELSE false END) AS failures
  FROM dates t CROSS JOIN report r LEFT JOIN checked x ON x.d = t.d AND x.table_name = r.table_name GROUP BY ALL
)
SELECT NULLIF(d, '99999999') AS run_date, table_name, column_name, check_name, checked_rows, failures,
       failures - COALESCE(lag(failures) OVER (PARTITION BY table_name, column_name, check_name ORDER BY d), 0) AS change,
       failures = 0 AS passed
FROM counted
"""
