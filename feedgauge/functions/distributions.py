"""Tail probabilities computed with the Apache Commons Math special functions bundled with Spark.

The expressions are evaluated in the JVM on result rows, so significance tests need no Python workers. Arguments are
the names of double columns.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MIN_STANDARD_ERROR = 1e-12
MIN_PROBABILITY = 1e-300


def _special_function_sql(class_name: str, method: str, args_sql: str) -> str:
    return f"double(try_reflect('org.apache.commons.math3.special.{class_name}', '{method}', {args_sql}))"


def normal_sf(z: str) -> Column:
    """Return the standard normal survival function, P(Z > z)."""
    return expr(
        f"CASE WHEN {z} IS NOT NULL THEN {_special_function_sql('Erf', 'erfc', f'{z} / sqrt(2)')} / 2 END"
    )


def student_t_two_sided_p_value(t: str, dof: str) -> Column:
    """Return the two-sided p-value of `t` under Student's t-distribution with `dof` degrees of freedom."""
    # For small t and large dof, dof / (dof + t^2) rounds to 1, so use the complement instead.
    centre = _special_function_sql(
        "Beta", "regularizedBeta", f"{t} * {t} / ({dof} + {t} * {t}), 0.5D, {dof} / 2"
    )
    tails = _special_function_sql(
        "Beta", "regularizedBeta", f"{dof} / ({dof} + {t} * {t}), {dof} / 2, 0.5D"
    )
    return expr(
        f"CASE WHEN abs({t}) < 1 THEN 1 - {centre} WHEN abs({t}) >= 1 THEN {tails} END"
    )


def chi_square_sf(statistic: str, dof: str) -> Column:
    """Return the chi-square survival function, P(X > statistic), with `dof` degrees of freedom."""
    tail = _special_function_sql(
        "Gamma", "regularizedGammaQ", f"{dof} / 2, {statistic} / 2"
    )
    return expr(f"CASE WHEN {statistic} IS NOT NULL THEN {tail} END")


def flush_underflow(probability: str) -> Column:
    """Flush probabilities below `MIN_PROBABILITY` to zero, since values that small lose precision."""
    return expr(f"IF({probability} < {MIN_PROBABILITY}, 0, {probability})")
