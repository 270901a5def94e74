"""DuckDB SQL equivalents of the jobs that process all experiments."""

from feedgauge.plans.shared_sql import (
    BOTH_ARMS,
    CTR,
    FEED_CTE,
    LIKES,
    VIEWS,
    all_tests,
    by_dimension,
    normal_tail,
    t_test,
)

# The XXH64 constants PRIME64_1 through PRIME64_5.
_XXHASH_PRIMES = (
    11400714785074694791,
    14029467366897019727,
    1609587929392839161,
    9650029242287828579,
    2870177450012600261,
)


def _multiply_by_prime(expr: str, prime_no: int) -> str:
    return f"(({expr}) * {_XXHASH_PRIMES[prime_no - 1]}::UHUGEINT % {2**64}::UHUGEINT)"


def _rotate_left(expr: str, bits: int) -> str:
    return f"(({expr} << {bits}) % {2**64}::UHUGEINT | ({expr} >> {64 - bits}))"


def unit_ctes(registry: str = "experiments") -> str:
    """Build a WITH clause defining the CTEs `arms`, `arm_rows`, `units`, `derived`, `buckets` and `observations`.

    `observations` includes a null placeholder per arm and metric so that experiments without units are not dropped.
    """
    return f"""
WITH {FEED_CTE},
arms AS (SELECT *, {BOTH_ARMS} FROM {registry}),
arm_rows AS (FROM arms JOIN feed USING (exp_group) WHERE event_date BETWEEN start_date AND end_date),
units AS (
    SELECT experiment_id, arm, user_id, {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr FROM arm_rows GROUP BY ALL),
derived AS (
    SELECT *, (likes + 5 * arm_ctr) / (views + 5) AS smoothed_ctr, likes - control_ctr * views AS surplus,
           CASE WHEN abs(surplus) <= 1e-9 THEN 0 ELSE surplus END AS linearized_likes
    FROM units
    JOIN (SELECT experiment_id, arm, {CTR} AS arm_ctr FROM arm_rows GROUP BY ALL) USING (experiment_id, arm)
    LEFT JOIN (SELECT experiment_id, {CTR} AS control_ctr FROM arm_rows WHERE arm = 'control' GROUP BY ALL)
        USING (experiment_id)),
lanes AS MATERIALIZED (
    SELECT DISTINCT user_id, {_multiply_by_prime(f"((user_id::HUGEINT + {2**64}) % {2**64})::UHUGEINT", 2)} AS lane,
           xor({_XXHASH_PRIMES[4] + 8}::UHUGEINT, {_multiply_by_prime(_rotate_left("lane", 31), 1)}) AS merged,
           ({_multiply_by_prime(_rotate_left("merged", 27), 1)} + {_XXHASH_PRIMES[3]}::UHUGEINT) % {2**64}::UHUGEINT AS state
    FROM units),
hashes AS (
    SELECT user_id, {_multiply_by_prime("xor(state, state >> 33)", 2)} AS once, {_multiply_by_prime("xor(once, once >> 29)", 3)} AS twice,
           (xor(twice, twice >> 32) % 50::UHUGEINT)::INT AS bucket
    FROM lanes),
buckets AS (
    SELECT experiment_id, arm, bucket, count(*) AS n_units, sum(likes) / nullif(sum(views), 0) AS bucket_ctr,
           list(ctr ORDER BY ctr NULLS LAST)[9 * count(ctr) // 10 + 1] AS ctr9
    FROM units JOIN hashes USING (user_id) GROUP BY ALL),
observations AS MATERIALIZED (
    SELECT experiment_id, arm, unnest(['ctr', 'smoothed_ctr', 'linearized_likes']) AS metric,
           unnest([ctr, smoothed_ctr, linearized_likes]) AS value
    FROM derived
    UNION ALL SELECT experiment_id, arm, 'bucket_ctr', bucket_ctr FROM buckets
    UNION ALL SELECT experiment_id, arm, unnest(['ctr', 'smoothed_ctr', 'linearized_likes', 'bucket_ctr']), NULL
    FROM arms)"""


def metric_tests_sql(*metrics: str) -> str:
    """Build a subquery that runs all tests per experiment and metric. Requires the CTEs from `unit_ctes`."""
    return all_tests(
        f"(FROM observations WHERE metric IN {list(metrics)})", "experiment_id, metric"
    )


_CTR_VALUES = "(FROM observations WHERE metric = 'ctr')"
_T_COLUMNS = "n_test, n_control, mean_test, mean_control, t, df, p_value"

EXPERIMENT_USER_METRICS = f"{unit_ctes()} SELECT * FROM units"

EXPERIMENT_UNITS_PREVIEW = f"""{unit_ctes()}
SELECT experiment_id, row_number() OVER (PARTITION BY experiment_id ORDER BY user_id, arm)::INT AS row_no,
       user_id, arm, likes, views, ctr
FROM units QUALIFY row_no <= 5"""

EXPERIMENT_ARM_SUMMARY = f"""{unit_ctes()}
SELECT u.experiment_id, u.arm, count(*) AS n_units, count(*) - count(u.ctr) AS no_view_units,
       count(other.arm) AS shared_units, sum(u.likes)::BIGINT AS likes, sum(u.views)::BIGINT AS views,
       sum(u.likes) / nullif(sum(u.views), 0) AS global_ctr, avg(u.ctr) AS mean_ctr
FROM units u
LEFT JOIN units other ON u.experiment_id = other.experiment_id AND u.user_id = other.user_id AND u.arm <> other.arm
GROUP BY ALL"""

EXPERIMENT_T_TESTS = f"""{unit_ctes()}
SELECT experiment_id, 'welch' AS method, {_T_COLUMNS} FROM {t_test(_CTR_VALUES, "experiment_id")}
UNION ALL SELECT experiment_id, 'student', {_T_COLUMNS} FROM {t_test(_CTR_VALUES, "experiment_id", pooled=True)}"""

EXPERIMENT_VARIANCE_TEST = f"""{unit_ctes()}
SELECT experiment_id, n_test, n_control, median_test, median_control, levene_w AS w, levene_p AS p_value
FROM {metric_tests_sql("ctr")}"""

EXPERIMENT_RANK_TEST = f"""{unit_ctes()}
SELECT experiment_id, n_test, n_control, wins, ties, u, superiority, rank_p AS p_value FROM {metric_tests_sql("ctr")}"""

EXPERIMENT_SCORECARD = f"""{unit_ctes()}
SELECT experiment_id, metric, n_test, n_control, mean_diff, levene_p, method, t_test_p, rank_p, superiority
FROM {metric_tests_sql("ctr", "smoothed_ctr", "linearized_likes")}"""

CTR_HISTOGRAM = f"""{unit_ctes()},
ranges AS (
    SELECT experiment_id, min(ctr) AS lo, coalesce(nullif(max(ctr), min(ctr)), min(ctr) + 1) AS hi
    FROM units GROUP BY ALL)
SELECT experiment_id, arm, bin_no, lo + bin_no * (hi - lo) / 50 AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / 50 AS bin_high,
       count(*) FILTER (least(floor(50 * (ctr - lo) / (hi - lo) + 1e-9), 49) = bin_no) AS n_units
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges) JOIN units USING (experiment_id)
WHERE ctr IS NOT NULL GROUP BY ALL"""

SMOOTHED_USER_CTR = f"{unit_ctes()} SELECT experiment_id, arm, user_id, ctr, arm_ctr, smoothed_ctr FROM derived"

LINEARIZED_USER_LIKES = f"""{unit_ctes()}
SELECT experiment_id, arm, user_id, likes, views, ctr, control_ctr, linearized_likes FROM derived"""

BUCKET_CTR_METRICS = f"{unit_ctes()} SELECT * FROM buckets"

BUCKET_TESTS = f"""{unit_ctes()}
SELECT experiment_id, n_test, n_control, levene_p, welch_p, rank_p, superiority FROM {metric_tests_sql("bucket_ctr")}"""

METRIC_SENSITIVITY = f"""{unit_ctes()},
tests AS (
    SELECT experiment_id, metric, CASE WHEN p_value < 1e-300 THEN 0 ELSE p_value END AS p
    FROM {t_test("observations", "experiment_id, metric")})
SELECT experiment_id, other.metric AS candidate, base.p AS ctr_p, other.p AS candidate_p,
       other.p < base.p AS more_sensitive
FROM tests base JOIN tests other USING (experiment_id)
WHERE base.metric = 'ctr' AND other.metric IN ('smoothed_ctr', 'linearized_likes')"""

EXPERIMENT_SEGMENT_EFFECTS = f"""{unit_ctes()},
segment_units AS (
    SELECT experiment_id, dimension, dimension_value, arm, user_id, {CTR} AS value
    FROM {by_dimension("arm_rows", "source", "os", "gender", "age")} GROUP BY ALL)
SELECT experiment_id, dimension, dimension_value, n_test, n_control,
       CASE WHEN abs(mean_test - mean_control) <= 1e-12 THEN 0 ELSE mean_test - mean_control END AS mean_diff, p_value
FROM {t_test("segment_units", "experiment_id, dimension, dimension_value")} WHERE n_test > 0 AND n_control > 0"""

EXPERIMENT_DAILY_PROGRESS = f"""{unit_ctes()},
standings AS (
    SELECT experiment_id, look.event_date, arm, user_id, {CTR} AS value
    FROM (SELECT DISTINCT experiment_id, event_date FROM arm_rows) look JOIN arm_rows USING (experiment_id)
    WHERE arm_rows.event_date <= look.event_date GROUP BY ALL)
SELECT experiment_id, event_date, n_test, n_control, mean_test, mean_control, p_value
FROM {t_test("standings", "experiment_id, event_date")}"""

# For integer degrees of freedom, the chi-square survival function is a finite sum, plus a normal tail if they are odd.
EXPERIMENT_BALANCE = f"""{unit_ctes()},
firsts AS (
    SELECT * FROM {by_dimension("arm_rows", "source", "os", "gender", "age")}
    QUALIFY row_number() OVER (PARTITION BY experiment_id, arm, user_id, dimension ORDER BY time, dimension_value) = 1),
cells AS (
    SELECT *, sum(a) OVER mix AS n_a, sum(b) OVER mix AS n_b, nullif((a + b) * n_a / (n_a + n_b), 0) AS expected_a,
           nullif((a + b) * n_b / (n_a + n_b), 0) AS expected_b
    FROM (SELECT experiment_id, dimension, count(*) FILTER (arm = 'test') AS a, count(*) FILTER (arm = 'control') AS b
          FROM firsts GROUP BY experiment_id, dimension, dimension_value)
    WINDOW mix AS (PARTITION BY experiment_id, dimension)),
tests AS (
    SELECT experiment_id, dimension, coalesce(sum(a), 0)::BIGINT AS n_test, coalesce(sum(b), 0)::BIGINT AS n_control,
           count(a) AS n_values,
           CASE WHEN count(a) > 1 THEN sum((a - expected_a) ** 2 / expected_a + (b - expected_b) ** 2 / expected_b)
           END AS chi2
    FROM (SELECT experiment_id, unnest(['source', 'os', 'gender', 'age']) AS dimension FROM experiments)
    LEFT JOIN cells USING (experiment_id, dimension) GROUP BY ALL)
SELECT *, CASE WHEN chi2 = 0 THEN 1 WHEN chi2 > 0 THEN (n_values - 1) % 2 * 2 * {normal_tail("sqrt(chi2)")} + coalesce(
    list_sum([exp(k / 2 * ln(chi2 / 2) - chi2 / 2 - lgamma(k / 2 + 1)) FOR k IN range(n_values - 3, -1, -2)]), 0)
    END AS p_value
FROM tests"""
