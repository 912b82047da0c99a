"""Expected-result SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant reads the input tables as views named after them and returns
what the job of the same name returns; the tests compare the two. Ranks
break ties by ascending ``sku_id`` and then ``week_start``.
"""

_SCORED = """
WITH scored AS (
  SELECT *, lag_1 AS prediction,
         abs(target_next_week - lag_1) AS abs_error,
         (target_next_week - lag_1) * (target_next_week - lag_1) AS squared_error
  FROM test_rows)
"""

_CARD = _SCORED + """,
card AS (
  SELECT sku_id, count(*) AS n_rows, avg(target_next_week) AS mean_actual,
         avg(prediction) AS mean_prediction, avg(abs_error) AS mae, sqrt(avg(squared_error)) AS rmse
  FROM scored GROUP BY sku_id)
"""

NAIVE_FORECAST = _SCORED + "SELECT week_start, sku_id, target_next_week, prediction FROM scored"

ROW_ERRORS = _SCORED + """
SELECT week_start, sku_id, target_next_week, prediction, abs_error, squared_error FROM scored"""

FORECAST_METRICS = _SCORED + """
SELECT count(*) AS n_rows, avg(abs_error) AS mae, sqrt(avg(squared_error)) AS rmse FROM scored"""

MAE_BY_SKU = _SCORED + """
SELECT sku_id, avg(abs_error) AS mae,
       row_number() OVER (ORDER BY avg(abs_error) DESC, sku_id) AS rank
FROM scored GROUP BY sku_id"""

SKU_SCORECARD = _CARD + "SELECT * FROM card"

WORST_SKUS = _CARD + """
SELECT row_number() OVER (ORDER BY mae DESC, sku_id) AS rank, * FROM card
ORDER BY mae DESC, sku_id LIMIT 15"""

BEST_SKUS = _CARD + """
SELECT row_number() OVER (ORDER BY mae, sku_id) AS rank, * FROM card
ORDER BY mae, sku_id LIMIT 15"""

LARGEST_ERRORS = _SCORED + """
SELECT row_number() OVER (ORDER BY abs_error DESC, sku_id, week_start) AS rank,
       week_start, sku_id, target_next_week, prediction, abs_error,
       avg_net_price, avg_discount_pct, promo_flag_week
FROM scored ORDER BY abs_error DESC, sku_id, week_start LIMIT 20"""

FIRST_SKUS = """
SELECT row_number() OVER (ORDER BY sku_id) AS rank, sku_id
FROM (SELECT DISTINCT sku_id FROM test_rows) ORDER BY sku_id LIMIT 4"""

PREVIEW_ROWS = _SCORED + """
SELECT row_number() OVER (ORDER BY sku_id, week_start) AS rank, week_start, sku_id,
       units_week, lag_1, target_next_week, prediction, abs_error
FROM scored ORDER BY sku_id, week_start LIMIT 18"""

WORST_SKU_SERIES = _SCORED + """,
worst AS (SELECT sku_id FROM scored GROUP BY sku_id ORDER BY avg(abs_error) DESC, sku_id LIMIT 1)
SELECT week_start, sku_id, units_week, lag_1, target_next_week, prediction, abs_error,
       avg_net_price, avg_discount_pct, promo_flag_week
FROM scored WHERE sku_id IN (SELECT sku_id FROM worst)"""

SAMPLE_SKU_SERIES = _SCORED + """
SELECT week_start, sku_id, target_next_week AS actual, prediction FROM scored
WHERE sku_id IN (SELECT DISTINCT sku_id FROM test_rows ORDER BY sku_id LIMIT 4)"""

ERROR_SUMMARY = _SCORED + """
SELECT * FROM (
  SELECT 'count' AS statistic, count(abs_error)::DOUBLE AS value FROM scored UNION ALL
  SELECT 'mean', avg(abs_error) FROM scored UNION ALL
  SELECT 'std', stddev_samp(abs_error) FROM scored UNION ALL
  SELECT 'min', min(abs_error) FROM scored UNION ALL
  SELECT '25%', quantile_cont(abs_error, 0.25) FROM scored UNION ALL
  SELECT '50%', quantile_cont(abs_error, 0.5) FROM scored UNION ALL
  SELECT '75%', quantile_cont(abs_error, 0.75) FROM scored UNION ALL
  SELECT 'max', max(abs_error) FROM scored)"""

ERROR_VALUE_COUNTS = _SCORED + """
SELECT abs_error, count(*) AS n_rows, row_number() OVER (ORDER BY abs_error) AS rank
FROM scored GROUP BY abs_error"""

ERROR_HISTOGRAM = _SCORED + """,
b0 AS (SELECT min(abs_error) AS lo0, max(abs_error) AS hi0 FROM scored),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
bins AS (SELECT i::INTEGER AS bin, lo + (i - 1) * (hi - lo) / 20 AS bin_start,
                lo + i * (hi - lo) / 20 AS bin_end FROM b, range(1, 21) t(i))
SELECT bin, bin_start, bin_end,
       (SELECT count(*) FROM scored s
        WHERE s.abs_error >= bins.bin_start AND (s.abs_error < bins.bin_end OR (bins.bin = 20 AND s.abs_error <= (SELECT hi FROM b)))) AS n_rows
FROM bins ORDER BY bin"""

ERROR_BY_PROMO = _SCORED + """
SELECT promo_flag_week, count(*) AS n_rows, avg(abs_error) AS mean_abs_error,
       avg(target_next_week) AS mean_actual, avg(prediction) AS mean_prediction
FROM scored GROUP BY promo_flag_week"""

_BUCKET = """CASE
  WHEN avg_discount_pct > -0.0001 AND avg_discount_pct <= 0 THEN '0%'
  WHEN avg_discount_pct > 0 AND avg_discount_pct <= 0.05 THEN '0-5%'
  WHEN avg_discount_pct > 0.05 AND avg_discount_pct <= 0.10 THEN '5-10%'
  WHEN avg_discount_pct > 0.10 AND avg_discount_pct <= 0.20 THEN '10-20%'
  WHEN avg_discount_pct > 0.20 AND avg_discount_pct <= 1.00 THEN '20%+' END"""

DISCOUNT_BUCKET = f"""
SELECT week_start, sku_id, avg_discount_pct, {_BUCKET} AS discount_bucket FROM test_rows"""

ERROR_BY_DISCOUNT = _SCORED + f""",
labels AS (SELECT * FROM (VALUES ('0%', 0), ('0-5%', 1), ('5-10%', 2), ('10-20%', 3), ('20%+', 4)) t(discount_bucket, ord)),
agg AS (SELECT {_BUCKET} AS discount_bucket, count(*) AS n_rows, avg(abs_error) AS mean_abs_error,
               avg(target_next_week) AS mean_actual FROM scored GROUP BY 1)
SELECT l.discount_bucket, coalesce(a.n_rows, 0) AS n_rows, a.mean_abs_error, a.mean_actual
FROM labels l LEFT JOIN agg a USING (discount_bucket) ORDER BY l.ord"""

ERROR_BY_WEEK = _SCORED + """
SELECT week_start, count(*) AS n_rows, avg(abs_error) AS mean_abs_error,
       sum(target_next_week) AS total_actual, sum(prediction) AS total_prediction
FROM scored GROUP BY week_start"""

ACTUAL_VS_PREDICTED = _SCORED + """
SELECT week_start, sku_id, target_next_week AS actual, prediction,
       (SELECT greatest(max(target_next_week), max(prediction)) FROM scored) AS max_val
FROM scored"""

EVALUATION_SUMMARY = _CARD + """
SELECT (SELECT avg(abs_error) FROM scored) AS mae, (SELECT sqrt(avg(squared_error)) FROM scored) AS rmse,
       (SELECT count(*) FROM scored) AS n_rows, (SELECT count(DISTINCT sku_id) FROM scored) AS n_skus,
       card.sku_id AS worst_sku, card.mae AS worst_sku_mae
FROM card ORDER BY card.mae DESC, card.sku_id LIMIT 1"""

NAIVE_BASELINE_REPORT = _SCORED + """
SELECT row_number() OVER (ORDER BY avg(abs_error) DESC, sku_id) AS rank, sku_id, avg(abs_error) AS mae
FROM scored GROUP BY sku_id ORDER BY mae DESC, sku_id LIMIT 10"""

PREDICTION_INTERVALS = """
WITH q AS (
  SELECT sku_id, quantile_cont(target_next_week - lag_1, 0.1) AS q_lo,
         quantile_cont(target_next_week - lag_1, 0.9) AS q_hi
  FROM train_rows GROUP BY sku_id)
SELECT t.week_start, t.sku_id, t.lag_1 AS prediction, t.lag_1 + q.q_lo AS lower, t.lag_1 + q.q_hi AS upper
FROM test_rows t LEFT JOIN q USING (sku_id)"""

READ_DATASETS = """
SELECT *, 'train' AS split FROM train_rows UNION ALL SELECT *, 'test' AS split FROM test_rows"""

ENCODE_SKU = """
WITH cats AS (SELECT sku_id, (row_number() OVER (ORDER BY sku_id) - 1)::INTEGER AS sku_index
              FROM (SELECT DISTINCT sku_id FROM train_rows))
SELECT 'train' AS split, week_start, sku_id, sku_index FROM train_rows LEFT JOIN cats USING (sku_id)
UNION ALL
SELECT 'test', week_start, sku_id, sku_index FROM test_rows LEFT JOIN cats USING (sku_id)"""

# -- weekly demand and model datasets ---------------------------------------

_FEATURES = """
WITH w AS (
  SELECT week_start, sku_id, units_week::DOUBLE AS units_week, avg_net_price, avg_discount_pct, promo_flag_week
  FROM sku_weeks),
f AS (
  SELECT *,
    lag(units_week, 1) OVER s AS lag_1, lag(units_week, 2) OVER s AS lag_2, lag(units_week, 4) OVER s AS lag_4,
    CASE WHEN count(units_week) OVER r4 = 4 THEN avg(units_week) OVER r4 END AS roll_mean_4,
    CASE WHEN count(units_week) OVER r8 = 8 THEN avg(units_week) OVER r8 END AS roll_mean_8,
    month(week_start)::INTEGER AS month, weekofyear(week_start)::INTEGER AS weekofyear,
    lead(units_week, 1) OVER s AS target_next_week,
    count(*) OVER (PARTITION BY sku_id) AS n_weeks
  FROM w
  WINDOW s AS (PARTITION BY sku_id ORDER BY week_start),
         r4 AS (PARTITION BY sku_id ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
         r8 AS (PARTITION BY sku_id ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)),
kept AS (
  SELECT * FROM f WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_4 IS NOT NULL
    AND roll_mean_4 IS NOT NULL AND roll_mean_8 IS NOT NULL AND avg_net_price IS NOT NULL
    AND avg_discount_pct IS NOT NULL AND promo_flag_week IS NOT NULL AND month IS NOT NULL
    AND weekofyear IS NOT NULL AND target_next_week IS NOT NULL),
trainable AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY sku_id) AS n_ok FROM kept WHERE n_weeks >= 8)
  WHERE n_ok >= 14),
split AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY sku_id ORDER BY week_start DESC) <= 6
                 THEN 'test' ELSE 'train' END AS split
  FROM trainable)
"""

_MODEL_COLS = """week_start, sku_id, units_week, avg_net_price, avg_discount_pct, promo_flag_week,
  lag_1, lag_2, lag_4, roll_mean_4, roll_mean_8, month, weekofyear, target_next_week"""

SCAN_WEEKLY = _FEATURES + "SELECT week_start, sku_id, units_week, avg_net_price, avg_discount_pct, promo_flag_week FROM w"
LAG_FEATURES = _FEATURES + "SELECT week_start, sku_id, lag_1, lag_2, lag_4 FROM f"
ROLLING_MEANS = _FEATURES + "SELECT week_start, sku_id, roll_mean_4, roll_mean_8 FROM f"
NEXT_WEEK_TARGET = _FEATURES + "SELECT week_start, sku_id, target_next_week FROM f"
CALENDAR_FEATURES = _FEATURES + "SELECT week_start, sku_id, month, weekofyear FROM f"
FILTER_MIN_HISTORY = _FEATURES + "SELECT week_start, sku_id, n_weeks FROM f WHERE n_weeks >= 8"
DROP_UNTRAINABLE_ROWS = _FEATURES + f"SELECT {_MODEL_COLS} FROM kept"
FILTER_MIN_TRAINABLE = _FEATURES + """
SELECT sku_id, count(*) AS n_rows FROM kept GROUP BY sku_id HAVING count(*) >= 14"""
SPLIT_PER_SKU = _FEATURES + "SELECT week_start, sku_id, split FROM split"
SPLIT_GLOBAL_CUTOFF = _FEATURES + """
SELECT week_start, sku_id,
       CASE WHEN week_start > (SELECT max(week_start) FROM trainable) - INTERVAL 42 DAY THEN 'test' ELSE 'train' END AS split
FROM trainable"""
BUILD_MODEL_DATASETS = _FEATURES + f"SELECT {_MODEL_COLS}, split FROM split"
DATASET_PROFILE = _FEATURES + """,
stages AS (
  SELECT 'loaded' AS stage, 0 AS ord, week_start, sku_id FROM w UNION ALL
  SELECT 'min_history', 1, week_start, sku_id FROM f WHERE n_weeks >= 8 UNION ALL
  SELECT 'trainable', 2, week_start, sku_id FROM trainable UNION ALL
  SELECT split, CASE split WHEN 'train' THEN 3 ELSE 4 END, week_start, sku_id FROM split),
names AS (SELECT * FROM (VALUES ('loaded', 0), ('min_history', 1), ('trainable', 2), ('train', 3), ('test', 4)) t(stage, ord))
SELECT n.stage, count(s.sku_id) AS n_rows, count(DISTINCT s.sku_id) AS n_skus,
       min(s.week_start) AS first_week, max(s.week_start) AS last_week
FROM names n LEFT JOIN stages s USING (stage) GROUP BY n.stage, n.ord ORDER BY n.ord"""

HISTORY_PROFILE = """
WITH per AS (SELECT sku_id, count(*)::DOUBLE AS n FROM sku_weeks GROUP BY sku_id)
SELECT * FROM (
  SELECT 'count' AS statistic, count(n)::DOUBLE AS value FROM per UNION ALL
  SELECT 'mean', avg(n) FROM per UNION ALL
  SELECT 'std', stddev_samp(n) FROM per UNION ALL
  SELECT 'min', min(n) FROM per UNION ALL
  SELECT '25%', quantile_cont(n, 0.25) FROM per UNION ALL
  SELECT '50%', quantile_cont(n, 0.5) FROM per UNION ALL
  SELECT '75%', quantile_cont(n, 0.75) FROM per UNION ALL
  SELECT 'max', max(n) FROM per)"""

WALK_FORWARD_VALIDATION = _FEATURES + """,
placed AS (
  SELECT *, ceil(back / 6.0)::INTEGER AS fold FROM (
    SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY week_start DESC) AS back,
           count(*) OVER (PARTITION BY sku_id) AS n_all FROM kept))
SELECT fold, count(*) AS n_rows, count(DISTINCT sku_id) AS n_skus,
       avg(abs(target_next_week - lag_1)) AS mae,
       sqrt(avg((target_next_week - lag_1) * (target_next_week - lag_1))) AS rmse
FROM placed WHERE fold <= 4 AND n_all - fold * 6 >= 8 GROUP BY fold ORDER BY fold"""

# -- stored line items --------------------------------------------------------

WEEK_START = """
SELECT invoice_num, sku_id, invoice_date, date_trunc('week', invoice_date)::DATE AS week_start FROM invoice_lines"""

WEEKLY_DEMAND = """
SELECT date_trunc('week', invoice_date)::DATE AS week_start, sku_id,
       sum(units) AS units_week, avg(net_unit_price)::DOUBLE AS avg_net_price,
       avg(discount_pct)::DOUBLE AS avg_discount_pct, max(promo_flag)::INTEGER AS promo_flag_week
FROM invoice_lines GROUP BY 1, 2"""

SKIP_LOADED_FILES = """
SELECT e.file_name AS source_file, count(l.source_file) AS stored_rows, count(l.source_file) > 0 AS skip
FROM export_files e LEFT JOIN invoice_lines l ON l.source_file = e.file_name
WHERE e.file_name LIKE '%.csv' GROUP BY e.file_name"""

WORST_SKUS_FROM_INVOICES = WEEKLY_DEMAND.replace("SELECT date_trunc", "WITH sku_weeks AS (SELECT date_trunc", 1) \
    + ")\n" + _FEATURES.replace("WITH w AS (", ", w AS (", 1) + """
SELECT sku_id, avg(abs(target_next_week - lag_1)) AS mae FROM split WHERE split = 'test'
GROUP BY sku_id ORDER BY mae DESC, sku_id LIMIT 10"""

# -- invoice exports ------------------------------------------------------------
# The CSV split is an RE2 pattern over the record plus a trailing comma: each
# field is either a quoted run (doubled quotes inside) or unquoted text.

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'nan', 'NaN', '#N/A', '<NA>')"


def _num(v: str) -> str:
    t = f"trim(replace({v}, ',', ''), {_WS})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DECIMAL(18,6)) END")


def _date(v: str) -> str:
    t = f"trim({v}, {_WS})"
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({t}, '%m/%d/%Y') END, "
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d') END)::DATE")


def _tok(v: str) -> str:
    return f"CASE WHEN {v} IN {_TOKENS} THEN NULL ELSE {v} END"


_EXPORTS = f"""
WITH rec AS (
  SELECT source_file, line_no,
         list_transform(regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
           lambda x: CASE WHEN x = '' OR x = '""' THEN NULL
                     WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS cells
  FROM invoice_records WHERE ends_with(source_file, '.csv')),
hdr AS (
  SELECT source_file, cells AS header,
         list_position(cells, 'RecType') AS p_rec, list_position(cells, 'InvNum') AS p_inv,
         list_position(cells, 'InvoiceDate') AS p_sku, list_position(cells, 'CustAddr1') AS p_brand,
         list_position(cells, 'CustAddr2') AS p_desc, list_position(cells, 'Trip') AS p_reg,
         list_position(cells, 'ZipCode') AS p_net,
         list_filter(['InvNum', 'InvoiceDate', 'CustAddr2', 'Trip', 'ZipCode'], lambda n: NOT list_contains(cells, n)) AS missing,
         (cells[29] IS NOT NULL OR cells[30] IS NOT NULL) AS named_fixed
  FROM rec WHERE line_no = 0),
det AS (
  SELECT r.source_file, r.line_no, r.cells[h.p_rec] AS rec_type, h.*, r.cells
  FROM rec r JOIN hdr h USING (source_file)
  WHERE trim(r.cells[h.p_rec], {_WS}) = 'Detail'),
fields AS (
  SELECT source_file, line_no,
         {_tok('cells[p_inv]')} AS inv_num, {_tok('cells[29]')} AS invoice_date_raw,
         {_tok('cells[p_sku]')} AS sku_id_raw, {_tok('cells[p_brand]')} AS brand_raw,
         {_tok('cells[p_desc]')} AS description_raw, {_tok('cells[30]')} AS qty_raw,
         {_tok('cells[p_reg]')} AS reg_unit_raw, {_tok('cells[p_net]')} AS net_unit_raw,
         len(missing) = 0 AND NOT named_fixed AS header_ok
  FROM det),
listing AS (SELECT file_name AS source_file FROM export_files WHERE ends_with(file_name, '.csv')),
checks AS (
  SELECT l.source_file,
         CASE WHEN coalesce(c.n_records, 0) = 0 THEN 'empty file'
              WHEN coalesce(d.n_detail, 0) = 0 THEN 'no detail rows'
              WHEN len(h.missing) > 0 THEN 'missing columns: ' || array_to_string(h.missing, ', ')
              WHEN h.named_fixed THEN 'position 28 or 29 is named' END AS reason
  FROM listing l
  LEFT JOIN (SELECT source_file, count(*) AS n_records FROM rec GROUP BY 1) c USING (source_file)
  LEFT JOIN (SELECT source_file, count(*) AS n_detail FROM det GROUP BY 1) d USING (source_file)
  LEFT JOIN hdr h USING (source_file)),
accepted AS (SELECT source_file FROM checks WHERE reason IS NULL),
staged AS (
  SELECT f.*, {_num('qty_raw')} AS qty, {_num('reg_unit_raw')} AS reg, {_num('net_unit_raw')} AS net,
         {_date('invoice_date_raw')} AS invoice_date
  FROM fields f WHERE source_file IN (SELECT source_file FROM accepted)),
complete AS (
  SELECT * FROM staged
  WHERE inv_num IS NOT NULL AND sku_id_raw IS NOT NULL AND invoice_date IS NOT NULL AND qty IS NOT NULL),
lines AS (
  SELECT source_file, line_no, inv_num AS invoice_num, invoice_date, sku_id_raw AS sku_id,
         description_raw AS description, qty AS units, reg AS reg_unit_price, net AS net_unit_price,
         pct AS discount_pct, CASE WHEN pct > 30 THEN 1 ELSE 0 END AS promo_flag
  FROM (SELECT *, round_even(greatest(CASE WHEN reg::DOUBLE > 0 AND net IS NOT NULL
                    THEN (reg::DOUBLE - net::DOUBLE) / reg::DOUBLE * 100.0 ELSE 0.0 END, 0.0), 0)::INTEGER AS pct
        FROM complete)),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_num, sku_id ORDER BY source_file, line_no) AS rn FROM lines)
  WHERE rn = 1)
"""

_LINE_COLS = """source_file, line_no, invoice_num, invoice_date, sku_id, description, units,
  reg_unit_price, net_unit_price, discount_pct, promo_flag"""

SCAN_INVOICE_EXPORTS = _EXPORTS + "SELECT source_file, line_no, cells FROM rec"
FILTER_DETAIL_RECORDS = _EXPORTS + "SELECT source_file, line_no, rec_type FROM det"
MAP_DETAIL_COLUMNS = _EXPORTS + """
SELECT source_file, line_no, inv_num, invoice_date_raw, sku_id_raw, brand_raw, description_raw,
       qty_raw, reg_unit_raw, net_unit_raw FROM fields"""
CLEAN_NUMERIC_COLUMNS = _EXPORTS + f"""
SELECT source_file, line_no, {_num('qty_raw')} AS qty, {_num('reg_unit_raw')} AS reg_unit,
       {_num('net_unit_raw')} AS net_unit FROM fields"""
CLEAN_INVOICE_DATES = _EXPORTS + f"SELECT source_file, line_no, {_date('invoice_date_raw')} AS invoice_date FROM fields"
VALIDATE_INVOICE_FILES = _EXPORTS + """
SELECT source_file, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM checks"""
DROP_INCOMPLETE_LINES = _EXPORTS + "SELECT source_file, line_no FROM complete"
DISCOUNT_PCT = _EXPORTS + "SELECT source_file, line_no, discount_pct FROM lines"
PROMO_FLAG = _EXPORTS + "SELECT source_file, line_no, discount_pct, promo_flag FROM lines"
REPLACE_STAGING_FILE = _EXPORTS + """
SELECT source_file, line_no, inv_num, invoice_date_raw, sku_id_raw, description_raw, brand_raw,
       qty AS qty_raw, reg AS reg_unit_raw, net AS net_unit_raw FROM complete"""
DEDUPE_LINE_ITEMS = _EXPORTS + f"SELECT {_LINE_COLS} FROM firsts"
INSERT_NEW_LINE_ITEMS = _EXPORTS + f"""
SELECT {_LINE_COLS} FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM invoice_lines s WHERE s.invoice_num = f.invoice_num AND s.sku_id = f.sku_id)"""
LOAD_NEW_EXPORTS = _EXPORTS + f""",
todo AS (SELECT source_file FROM accepted
         WHERE source_file NOT IN (SELECT DISTINCT source_file FROM invoice_lines WHERE source_file IS NOT NULL)),
new_firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_num, sku_id ORDER BY source_file, line_no) AS rn
    FROM lines WHERE source_file IN (SELECT source_file FROM todo))
  WHERE rn = 1)
SELECT {_LINE_COLS} FROM new_firsts f
WHERE NOT EXISTS (SELECT 1 FROM invoice_lines s WHERE s.invoice_num = f.invoice_num AND s.sku_id = f.sku_id)"""
LOAD_AUDIT = _EXPORTS + """
SELECT a.source_file, count(c.line_no) AS staged_rows,
       (SELECT count(*) FROM firsts f WHERE f.source_file = a.source_file) AS inserted_rows,
       count(c.line_no) - (SELECT count(*) FROM firsts f WHERE f.source_file = a.source_file) AS skipped_rows
FROM accepted a LEFT JOIN complete c USING (source_file) GROUP BY a.source_file"""
RELOAD_ALL_INVOICES = _EXPORTS + """
SELECT date_trunc('week', invoice_date)::DATE AS week_start, sku_id, sum(units) AS units_week,
       avg(net_unit_price)::DOUBLE AS avg_net_price, avg(discount_pct)::DOUBLE AS avg_discount_pct,
       max(promo_flag)::INTEGER AS promo_flag_week
FROM firsts GROUP BY 1, 2"""

EXPORTS_TO_NAIVE_METRICS = _EXPORTS + """,
sku_weeks AS (
  SELECT date_trunc('week', invoice_date)::DATE AS week_start, sku_id, sum(units) AS units_week,
         avg(net_unit_price)::DOUBLE AS avg_net_price, avg(discount_pct)::DOUBLE AS avg_discount_pct,
         max(promo_flag)::INTEGER AS promo_flag_week
  FROM firsts GROUP BY 1, 2)
""" + _FEATURES.replace("WITH w AS (", ", w AS (", 1) + """
SELECT count(*) AS n_rows, count(DISTINCT sku_id) AS n_skus, avg(abs(target_next_week - lag_1)) AS mae,
       sqrt(avg((target_next_week - lag_1) * (target_next_week - lag_1))) AS rmse
FROM split WHERE split = 'test'"""

ASSEMBLE_FEATURES = """
WITH cats AS (SELECT sku_id, (row_number() OVER (ORDER BY sku_id) - 1)::DOUBLE AS sku_index
              FROM (SELECT DISTINCT sku_id FROM train_rows)),
both_sets AS (SELECT 'train' AS split, * FROM train_rows UNION ALL SELECT 'test', * FROM test_rows)
SELECT split, week_start, sku_id,
       [lag_1, lag_2, lag_4, roll_mean_4, roll_mean_8, avg_net_price, avg_discount_pct,
        promo_flag_week::DOUBLE, month::DOUBLE, weekofyear::DOUBLE, sku_index] AS features,
       target_next_week AS label
FROM both_sets LEFT JOIN cats USING (sku_id)"""

LOAD_INVOICE_FILE = _EXPORTS + f""",
chosen AS (SELECT max(source_file) AS name FROM accepted),
file_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_num, sku_id ORDER BY line_no) AS rn
    FROM lines WHERE source_file = (SELECT name FROM chosen))
  WHERE rn = 1)
SELECT {_LINE_COLS} FROM file_lines f
WHERE NOT EXISTS (SELECT 1 FROM invoice_lines s WHERE s.source_file = f.source_file)
  AND NOT EXISTS (SELECT 1 FROM invoice_lines s WHERE s.invoice_num = f.invoice_num AND s.sku_id = f.sku_id)"""

INTERMITTENT_DEMAND = """
WITH spans AS (SELECT sku_id, min(week_start) AS lo, max(week_start) AS hi FROM sku_weeks GROUP BY sku_id),
weeks AS (SELECT sku_id, unnest(generate_series(lo, hi, INTERVAL 7 DAY))::DATE AS week_start FROM spans),
filled AS (SELECT w.sku_id, w.week_start, coalesce(s.units_week, 0)::DOUBLE AS units
           FROM weeks w LEFT JOIN sku_weeks s USING (sku_id, week_start)),
runs AS (SELECT *, count(*) FILTER (units > 0) OVER (PARTITION BY sku_id ORDER BY week_start) AS run FROM filled),
gaps AS (SELECT sku_id, run, count(*) FILTER (units <= 0) AS gap FROM runs GROUP BY ALL),
longest AS (SELECT sku_id, max(gap) AS longest_gap FROM gaps GROUP BY sku_id)
SELECT sku_id, count(*) AS n_weeks, count(*) FILTER (units > 0) AS n_demand_weeks,
       1 - count(*) FILTER (units > 0) / count(*) AS zero_share, avg(units) AS mean_units,
       stddev_samp(units) AS std_units, any_value(longest_gap) AS longest_gap
FROM filled JOIN longest USING (sku_id) GROUP BY sku_id
"""

PROMO_UPLIFT = """
WITH promos AS (
  SELECT p.sku_id, p.units_week::DOUBLE AS units,
         (SELECT list(b.units_week::DOUBLE ORDER BY b.week_start DESC)[1:4] FROM sku_weeks b
          WHERE b.sku_id = p.sku_id AND b.week_start < p.week_start AND b.promo_flag_week = 0) AS before
  FROM sku_weeks p WHERE promo_flag_week = 1),
per AS (SELECT sku_id, count(*) AS n_promo_weeks, avg(units) AS promo_units, avg(list_avg(before)) AS usual_units
        FROM promos WHERE len(before) = 4 GROUP BY sku_id)
SELECT *, CASE WHEN usual_units > 0 THEN promo_units / usual_units - 1 END AS uplift FROM per
"""

INTERMITTENT_FORECAST = """
WITH RECURSIVE spans AS (SELECT sku_id, min(week_start) AS lo, max(week_start) AS hi FROM sku_weeks GROUP BY sku_id),
weeks AS (SELECT sku_id, unnest(generate_series(lo, hi, INTERVAL 7 DAY))::DATE AS week_start FROM spans),
filled AS (SELECT w.sku_id, row_number() OVER (PARTITION BY w.sku_id ORDER BY week_start) AS i, coalesce(s.units_week, 0)::DOUBLE AS u
           FROM weeks w LEFT JOIN sku_weeks s USING (sku_id, week_start)),
steps AS (
  SELECT sku_id, 0::BIGINT AS i, 0::DOUBLE AS u, NULL::DOUBLE AS size, NULL::DOUBLE AS gap, 0::BIGINT AS sold, NULL::DOUBLE AS error, NULL::DOUBLE AS naive FROM spans
  UNION ALL
  SELECT f.sku_id, f.i, f.u,
         CASE WHEN f.u <= 0 THEN s.size WHEN s.size IS NULL THEN f.u ELSE s.size + 0.1 * (f.u - s.size) END,
         CASE WHEN f.u <= 0 THEN s.gap WHEN s.size IS NULL THEN f.i ELSE s.gap + 0.1 * (f.i - s.sold - s.gap) END,
         CASE WHEN f.u > 0 THEN f.i ELSE s.sold END,
         abs(f.u - s.size / s.gap), CASE WHEN s.size IS NOT NULL THEN abs(f.u - s.u) END
  FROM steps s JOIN filled f ON f.sku_id = s.sku_id AND f.i = s.i + 1)
SELECT sku_id, coalesce(arg_max(size / gap, i), 0) AS forecast, avg(error) AS mae, avg(naive) AS naive_mae FROM steps GROUP BY sku_id
"""

WEEKLY_REORDER_RUN = "WITH inserted AS (" + LOAD_NEW_EXPORTS + """),
all_lines AS (SELECT invoice_date, sku_id, units, net_unit_price, discount_pct, promo_flag FROM invoice_lines UNION ALL
              SELECT invoice_date, sku_id, units, net_unit_price, discount_pct, promo_flag FROM inserted),
sku_weeks AS (""" + WEEKLY_DEMAND.replace("FROM invoice_lines", "FROM all_lines") + ")" \
    + _FEATURES.replace("WITH w AS (", ", w AS (", 1) + """
SELECT sku_id, max(week_start) AS last_week, avg(units_week) AS avg_weekly_demand,
       1.645 * stddev_samp(target_next_week - lag_1) AS safety_stock,
       2 * avg(units_week) + 1.645 * stddev_samp(target_next_week - lag_1) AS reorder_point
FROM split WHERE split = 'test' GROUP BY sku_id"""
