"""Special functions for feature screening that Spark SQL does not provide. Both take SQL expression strings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DIGAMMA_SHIFT = 10
_SIMPSON_PANELS = 2000


def digamma(value: str) -> Column:
    """Approximate the digamma function psi(x) for x > 0 to within 1e-10.

    Evaluates the asymptotic series at x + 10, then applies the recurrence psi(x) = psi(x + 1) - 1/x.
    """
    z = f"(({value}) + {_DIGAMMA_SHIFT}D)"
    series = f"ln({z}) - 1 / (2 * {z}) - 1 / (12 * pow({z}, 2)) + 1 / (120 * pow({z}, 4)) - 1 / (252 * pow({z}, 6))"
    return expr(
        series
        + "".join(f" - 1 / (({value}) + {step}D)" for step in range(_DIGAMMA_SHIFT))
    )


def student_two_sided_p(t: str, dof: str) -> Column:
    """Compute the two-sided Student's t p-value for ``dof`` >= 1 degrees of freedom, or null if ``t`` is null.

    Substituting t = sqrt(dof) * tan(theta) makes the density proportional to cos(theta)^(dof - 1) on [0, pi/2], so
    P(|T| >= |t|) is a ratio of two smooth integrals, evaluated with Simpson's rule. Integration stops at
    theta = 12 / sqrt(dof), beyond which the integrand is below 1e-30.
    """
    upper = f"least(pi() / 2, 12 / sqrt({dof}))"

    def integrate(lower: str) -> str:
        step = f"(({upper} - {lower}) / {_SIMPSON_PANELS})"
        weight = f"IF(i IN (0, {_SIMPSON_PANELS}), 1, 2 + 2 * (i % 2))"
        integrand = f"exp((1 - ({dof})) / 2 * log1p(pow(tan({lower} + i * {step}), 2)))"
        return f"({step} * aggregate(sequence(0, {_SIMPSON_PANELS}), 0D, (total, i) -> total + {weight} * {integrand}))"

    theta = f"least(atan(abs({t}) / sqrt({dof})), {upper})"
    return expr(f"IF(({t}) IS NULL, NULL, {integrate(theta)} / {integrate('0D')})")
