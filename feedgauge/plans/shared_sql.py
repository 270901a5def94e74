"""Shared SQL fragments for the DuckDB reference queries that reproduce each job's results with default parameters.

The queries favour readability over speed, and deliberately use different algorithms from the Spark code: pairwise
comparison and numerical integration of densities. They read the input tables as views and return naive UTC timestamps.
"""


def _log_sql(table: str) -> str:
    return f"""
    SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time, make_timestamp(epoch_us(loaded_at)) AS loaded_at),
           make_timestamp(epoch_us(time))::DATE AS event_date
    FROM {table} WHERE user_id IS NOT NULL AND time IS NOT NULL"""


FEED_CTE = f"feed AS ({_log_sql('feed_actions')})"
LOG_CTES = f"{FEED_CTE}, messages AS ({_log_sql('message_actions')})"
VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
CTR = f"{LIKES} / nullif({VIEWS}, 0)"
BOTH_ARMS = "unnest(['test', 'control']) AS arm, unnest([test_group, control_group]) AS exp_group"


def by_dimension(table: str, *dimensions: str) -> str:
    """Build a subquery that unpivots `dimensions` into rows. The dimension 'all' has a single value."""
    value_exprs = {
        name: "'all'" if name == "all" else f"coalesce({name}::VARCHAR, 'unknown')"
        for name in dimensions
    }
    selects = [
        f"SELECT *, '{name}' AS dimension, {value_exprs[name]} AS dimension_value FROM {table}"
        for name in value_exprs
    ]
    return f"({' UNION ALL '.join(selects)})"


def _upper_tail_integral(lower_bound: str, log_density: str) -> str:
    """Build SQL that integrates a density in `x` from `lower_bound` to infinity by double-exponential quadrature."""
    offset = "exp(pi() / 2 * sinh(node / 64))"
    return f"""list_sum([
        [exp({log_density}) FOR x IN [{lower_bound} + {offset}]][1] * {offset} * pi() / 2 * cosh(node / 64) / 64
        FOR node IN range(-288, 289)])"""


def normal_tail(z: str) -> str:
    """Build SQL for the standard normal survival function at a non-negative `z`."""
    return _upper_tail_integral(z, "-x * x / 2 - ln(2 * pi()) / 2")


def student_two_sided(t: str, dof: str) -> str:
    """Build SQL for the two-sided p-value of a t statistic with `dof` degrees of freedom."""
    log_norm = f"lgamma(({dof} + 1) / 2) - lgamma({dof} / 2) - ln({dof} * pi()) / 2"
    tail = _upper_tail_integral(
        f"abs({t})", f"{log_norm} - ({dof} + 1) / 2 * ln(1 + x * x / {dof})"
    )
    return f"CASE WHEN abs({t}) < 1e-13 THEN 1 ELSE 2 * {tail} END"


def t_test(observations: str, keys: str, pooled: bool = False) -> str:
    """Build a subquery comparing `value` between two arms per key with Welch's t-test, or Student's if `pooled`."""
    if pooled:
        dof = "(n_test + n_control - 2)::DOUBLE"
        variance = f"((n_test - 1) * v_test + (n_control - 1) * v_control) / {dof} * (1 / n_test + 1 / n_control)"
    else:
        variance = "(v_test / n_test + v_control / n_control)"
        denominator = "(v_test / n_test) ** 2 / (n_test - 1) + (v_control / n_control) ** 2 / (n_control - 1)"
        dof = f"{variance} ** 2 / ({denominator})"
    return f"""(
    SELECT *, {student_two_sided("t", "df")} AS p_value FROM (
        SELECT *, least(n_test, n_control) >= 2 AND sqrt({variance}) >= 1e-12 AS testable,
               CASE WHEN testable THEN (mean_test - mean_control) / sqrt({variance}) END AS t,
               CASE WHEN testable THEN {dof} END AS df
        FROM (
            SELECT {keys},
                   count(value) FILTER (arm = 'test') AS n_test, count(value) FILTER (arm = 'control') AS n_control,
                   avg(value) FILTER (arm = 'test') AS mean_test, avg(value) FILTER (arm = 'control') AS mean_control,
                   var_samp(value) FILTER (arm = 'test') AS v_test,
                   var_samp(value) FILTER (arm = 'control') AS v_control
            FROM {observations} GROUP BY {keys})))"""


def all_tests(observations: str, keys: str) -> str:
    """Build a subquery comparing `value` between two arms per key with both t-tests, Levene's and Mann-Whitney U."""
    abs_deviations = f"""(
        SELECT * REPLACE (abs(value - median(value) OVER (PARTITION BY {keys}, arm)) AS value) FROM {observations})"""
    value_counts = f"(SELECT {keys}, arm, value, count(value) AS n FROM {observations} GROUP BY ALL)"
    return f"""(
    SELECT *, CASE WHEN least(n_test, n_control) >= 2 AND rank_error >= 1e-12
                   THEN least(1, 2 * {normal_tail("greatest(abs(u - pairs / 2) - 0.5, 0) / rank_error")}) END AS rank_p
    FROM (
        SELECT {keys}, welch.n_test, welch.n_control, welch.mean_test - welch.mean_control AS mean_diff,
               welch.p_value AS welch_p, levene.t ** 2 AS levene_w, levene.p_value AS levene_p,
               CASE WHEN levene_p > 0.05 THEN 'student' ELSE 'welch' END AS method,
               CASE WHEN levene_p > 0.05 THEN student.p_value ELSE welch_p END AS t_test_p,
               median_test, median_control, coalesce(won, 0)::BIGINT AS wins, coalesce(tied, 0)::BIGINT AS ties,
               wins + ties / 2 AS u, welch.n_test * welch.n_control AS pairs, wins / nullif(pairs, 0) AS superiority,
               sqrt(pairs / 12 * (total + 1 - tie_term / nullif(total * (total - 1), 0))) AS rank_error
        FROM {t_test(observations, keys)} welch
        JOIN {t_test(observations, keys, pooled=True)} student USING ({keys})
        JOIN {t_test(abs_deviations, keys, pooled=True)} levene USING ({keys})
        JOIN (SELECT {keys}, median(value) FILTER (arm = 'test') AS median_test,
                     median(value) FILTER (arm = 'control') AS median_control
              FROM {observations} GROUP BY ALL) USING ({keys})
        JOIN (SELECT {keys}, sum(n) AS total, sum(n * n * n - n) AS tie_term
              FROM (SELECT {keys}, value, sum(n) AS n FROM {value_counts} GROUP BY ALL) GROUP BY ALL) USING ({keys})
        LEFT JOIN (SELECT {keys}, sum(a.n * b.n) FILTER (a.value > b.value) AS won,
                          sum(a.n * b.n) FILTER (a.value = b.value) AS tied
                   FROM {value_counts} a JOIN {value_counts} b USING ({keys})
                   WHERE a.arm = 'test' AND b.arm = 'control' GROUP BY ALL) USING ({keys})))"""
