"""Scoring jobs over the submitted result files and the truth files.

The ``*_SQL`` constants state the same results as DuckDB queries over the
``submission_lines`` and ``presence_lines`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumage.operators import scoring as C
from plumage.plans.duck import DECIMAL_RE
from plumage.plans.inference import write_predictions
from plumage.sources.tables import PRESENCE_LINES, SUBMISSION_LINES, read_table
from plumage.sources.workspace import new_folder

# Submission scored by the single-submission job unless another is named.
DEFAULT_SUBMISSION = "team_heron/v1"


def _inputs(spark, tables_dir):
    return read_table(spark, tables_dir, SUBMISSION_LINES), read_table(spark, tables_dir, PRESENCE_LINES)


def scan_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.scan_predictions(*_inputs(spark, tables_dir))


# Lines of both kinds of file with white space removed and fields split.
_PARSED = r"""
parsed AS (
  SELECT kind, file, line_no, line AS raw, submission, submitted_at,
         regexp_replace(line, '\s', '', 'g') AS cleaned,
         CASE WHEN rtrim(regexp_replace(line, '\s', '', 'g'), ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(regexp_replace(line, '\s', '', 'g'), ','), ',') END AS f
  FROM (
    SELECT 'result' AS kind, file_name AS file, line_no, line, submission, submitted_at FROM submission_lines
    UNION ALL
    SELECT 'truth', truth_file, line_no, line, NULL, NULL FROM presence_lines
  ) WHERE line_no <> 0
),
rows AS (
  SELECT kind, file, line_no, raw, submission, submitted_at, cleaned = '' AS blank,
         len(f) AS n_fields, f[1] AS id, f[2] AS value
  FROM parsed
)"""

SCAN_PREDICTIONS_SQL = f"""
WITH {_PARSED}
SELECT kind, file, line_no, n_fields, id, value FROM rows
"""


def check_field_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.check_field_count(*_inputs(spark, tables_dir))


CHECK_FIELD_COUNT_SQL = f"""
WITH {_PARSED}
SELECT kind, file, line_no, n_fields, raw FROM rows WHERE NOT blank AND n_fields <> 2
"""


def pair_with_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.pair_with_truth(*_inputs(spark, tables_dir))


PAIR_WITH_TRUTH_SQL = f"""
WITH {_PARSED}
SELECT r.submission, r.file AS result_file, r.line_no AS result_line_no, t.file AS truth_file,
       t.line_no AS truth_line_no, r.id, r.value AS result_value, t.value AS truth_value,
       r.value = t.value AS equal
FROM rows r JOIN rows t ON r.id = t.id
WHERE r.kind = 'result' AND t.kind = 'truth' AND r.n_fields = 2 AND t.n_fields = 2
"""


def check_id_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.check_id_alignment(*_inputs(spark, tables_dir))


CHECK_ID_ALIGNMENT_SQL = f"""
WITH {_PARSED},
r AS (SELECT submission, id, count(*) AS c FROM rows WHERE kind = 'result' AND n_fields = 2 GROUP BY ALL),
t AS (SELECT id, count(*) AS c FROM rows WHERE kind = 'truth' AND n_fields = 2 GROUP BY ALL),
s AS (SELECT DISTINCT submission FROM submission_lines)
SELECT submission, id, 'extra' AS problem, c AS count FROM r WHERE id NOT IN (SELECT id FROM t)
UNION ALL
SELECT submission, id, 'duplicate', c FROM r WHERE c >= 2
UNION ALL
SELECT s.submission, t.id, 'missing', 0 FROM s, t
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.submission = s.submission AND r.id = t.id)
UNION ALL
SELECT s.submission, t.id, 'truth_duplicate', t.c FROM s, t WHERE t.c >= 2
"""


def score_all_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.score_all_submissions(*_inputs(spark, tables_dir))


SCORE_ALL_SUBMISSIONS_SQL = f"""
WITH {_PARSED},
sub AS (SELECT * FROM rows WHERE kind = 'result' AND NOT blank),
ids AS (SELECT submission, id, count(*) AS n, min(value) AS value FROM sub WHERE n_fields = 2 GROUP BY ALL),
truth AS (
  SELECT id, CASE WHEN count(DISTINCT value) = 1 THEN min(value) END AS truth_value
  FROM rows WHERE kind = 'truth' AND n_fields = 2 GROUP BY id
),
j AS (SELECT ids.*, t.id IS NOT NULL AS in_truth, t.truth_value FROM ids LEFT JOIN truth t USING (id)),
stats AS (
  SELECT submission,
    count(*) FILTER (WHERE n = 1 AND in_truth) AS pairs,
    count(*) FILTER (WHERE n = 1 AND in_truth AND value = truth_value) AS correct,
    count(*) FILTER (WHERE n >= 2) AS duplicate_ids,
    count(*) FILTER (WHERE in_truth) AS matched,
    count(*) FILTER (WHERE NOT in_truth) AS extra
  FROM j GROUP BY submission
),
bad AS (SELECT submission, count(*) FILTER (WHERE n_fields <> 2) AS bad_rows FROM sub GROUP BY submission)
SELECT b.submission, coalesce(pairs, 0) AS pairs, coalesce(correct, 0) AS correct,
  CASE WHEN coalesce(pairs, 0) > 0 THEN correct / pairs END AS accuracy,
  bad_rows, coalesce(duplicate_ids, 0) AS duplicate_ids,
  (SELECT count(*) FROM truth) - coalesce(matched, 0) AS missing, coalesce(extra, 0) AS extra
FROM bad b LEFT JOIN stats USING (submission)
"""


def score_predictions(spark: SparkSession, tables_dir: str, submission: str = DEFAULT_SUBMISSION) -> DataFrame:
    return C.score_predictions(*_inputs(spark, tables_dir), submission)


SCORE_PREDICTIONS_SQL = f"""
WITH {_PARSED},
r AS (SELECT id, value FROM rows WHERE kind = 'result' AND submission = '{DEFAULT_SUBMISSION}' AND n_fields = 2),
t AS (SELECT id, value FROM rows WHERE kind = 'truth' AND n_fields = 2),
p AS (SELECT count(*) AS pairs, count(*) FILTER (WHERE r.value = t.value) AS correct FROM r JOIN t USING (id))
SELECT pairs, correct, CASE WHEN pairs > 0 THEN correct / pairs END AS accuracy,
  CASE WHEN pairs > 0 THEN 'Accuracy= ' || printf('%.6f', correct / pairs) END AS message
FROM p
"""


def score_lockstep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.score_lockstep(*_inputs(spark, tables_dir))


SCORE_LOCKSTEP_SQL = r"""
WITH parsed AS (
  SELECT kind, file, regexp_extract(file, '([^/]*)$', 1) AS name, line_no,
    CASE WHEN rtrim(regexp_replace(line, '\s', '', 'g'), ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(regexp_replace(line, '\s', '', 'g'), ','), ',') END AS f
  FROM (
    SELECT 'result' AS kind, file_name AS file, line_no, line FROM submission_lines
    UNION ALL SELECT 'truth', truth_file, line_no, line FROM presence_lines
  ) WHERE line_no <> 0
),
p AS (
  SELECT r.file AS result_file, r.line_no,
    CASE WHEN len(r.f) <> 2 OR len(t.f) <> 2 THEN 1 WHEN r.f[1] <> t.f[1] THEN 2 END AS error,
    r.f[2] = t.f[2] AS eq
  FROM parsed r JOIN parsed t ON r.name = t.name AND r.line_no = t.line_no
  WHERE r.kind = 'result' AND t.kind = 'truth'
),
stop AS (SELECT result_file, arg_min(error, line_no) AS error, min(line_no) AS line_no FROM p WHERE error IS NOT NULL GROUP BY ALL),
cnt AS (
  SELECT p.result_file, count(*) AS pairs, count(*) FILTER (WHERE eq) AS correct
  FROM p LEFT JOIN stop s USING (result_file) WHERE s.line_no IS NULL OR p.line_no < s.line_no GROUP BY ALL
),
files AS (SELECT DISTINCT file_name AS result_file, regexp_extract(file_name, '([^/]*)$', 1) AS name FROM submission_lines),
tf AS (SELECT DISTINCT truth_file, regexp_extract(truth_file, '([^/]*)$', 1) AS name FROM presence_lines),
o AS (
  SELECT f.result_file, tf.truth_file,
    CASE s.error WHEN 1 THEN 'field_count' WHEN 2 THEN 'id_mismatch' ELSE 'ok' END AS status,
    coalesce(c.pairs, 0) AS pairs, coalesce(c.correct, 0) AS correct
  FROM files f LEFT JOIN tf USING (name) LEFT JOIN stop s USING (result_file) LEFT JOIN cnt c USING (result_file)
)
SELECT result_file, truth_file, status, pairs, correct,
  CASE WHEN status = 'ok' AND pairs > 0 THEN correct / pairs END AS accuracy,
  CASE WHEN status = 'ok' AND pairs > 0 THEN 'Accuracy= ' || printf('%.6f', correct / pairs) END AS message
FROM o
"""


def latest_submission_per_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs, presence = _inputs(spark, tables_dir)
    return C.latest_submission_per_team(subs, C.score_all_submissions(subs, presence))


LATEST_SUBMISSION_PER_TEAM_SQL = f"""
WITH board AS ({SCORE_ALL_SUBMISSIONS_SQL}),
times AS (SELECT submission, max(submitted_at) AS submitted_at FROM submission_lines GROUP BY ALL),
latest AS (
  SELECT split_part(submission, '/', 1) AS team, arg_max(submission, (submitted_at, submission)) AS submission,
         max(submitted_at) AS submitted_at
  FROM times GROUP BY ALL
)
SELECT l.team, l.submission, l.submitted_at, b.accuracy,
  CAST(dense_rank() OVER (ORDER BY b.accuracy DESC NULLS LAST) AS INTEGER) AS rank
FROM latest l LEFT JOIN board b USING (submission)
"""


def blend_latest_submissions(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Combine all teams' latest submissions by vote and write them as a result file, by default to a new folder.

    The written votes are read back, so the result file and the returned rows agree.
    """
    folder = folder or new_folder(spark, "blend")
    C.blend_latest_submissions(*_inputs(spark, tables_dir)).write.parquet(f"{folder}/votes")
    blended = spark.read.parquet(f"{folder}/votes")
    write_predictions(blended.withColumnRenamed("id", "sampling_event_id"), f"{folder}/results")
    return blended


BLEND_LATEST_SUBMISSIONS_SQL = f"""
WITH {_PARSED},
times AS (SELECT submission, max(submitted_at) AS submitted_at FROM submission_lines GROUP BY ALL),
latest AS (SELECT arg_max(submission, (submitted_at, submission)) AS submission FROM times GROUP BY split_part(submission, '/', 1)),
given AS (
  SELECT submission, id, CASE WHEN regexp_matches(value, {DECIMAL_RE}) THEN CAST(value AS DOUBLE) END AS value
  FROM rows JOIN latest USING (submission) WHERE kind = 'result' AND n_fields = 2
),
team_votes AS (
  SELECT id, CASE WHEN bool_and(coalesce(value = 1, false)) THEN 1 WHEN bool_and(coalesce(value = 0, false)) THEN 0 END AS vote
  FROM given GROUP BY submission, id
),
counted AS (SELECT id, count(vote) AS votes, coalesce(sum(vote), 0) AS positive_votes FROM team_votes GROUP BY id)
SELECT id, CAST(coalesce(votes, 0) AS INTEGER) AS votes, CAST(coalesce(positive_votes, 0) AS INTEGER) AS positive_votes,
  CASE WHEN coalesce(votes, 0) > 0 AND 2 * positive_votes >= votes THEN 1 ELSE 0 END AS prediction
FROM (SELECT DISTINCT id FROM rows WHERE kind = 'truth' AND n_fields = 2) LEFT JOIN counted USING (id)
"""
