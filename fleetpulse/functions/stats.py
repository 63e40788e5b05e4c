"""Statistical column expressions that Spark SQL lacks as built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 0.975 quantile of Student's t distribution for 1 to 30 degrees of freedom
# (the two-sided 95% critical values of standard statistical tables).
T_975_TABLE = [
    12.706204736174698, 4.302652729749464, 3.182446305284263, 2.776445105197793,
    2.570581835636314, 2.446911851144969, 2.364624251592785, 2.306004135204166,
    2.262157162798205, 2.228138851986274, 2.200985160082949, 2.178812829667228,
    2.160368656461013, 2.144786687917804, 2.131449545559774, 2.119905299221255,
    2.109815577833317, 2.100922040241034, 2.093024054408309, 2.085963447265863,
    2.079613844727681, 2.073873067904015, 2.068657610419041, 2.063898561628021,
    2.059538552753294, 2.055529438642871, 2.051830516480284, 2.048407141795244,
    2.045229642132703, 2.042272456301238,
]

# 0.975 quantile of the standard normal distribution.
Z_975 = 1.959963984540054


def t_quantile_975_value(df: float) -> float:
    """Python twin of :func:`t_quantile_975`, for tests and small reports."""
    if df < 1:
        return float("nan")
    if df <= len(T_975_TABLE):
        return T_975_TABLE[int(df) - 1]
    x, v = Z_975, float(df)
    g1 = (x**3 + x) / 4
    g2 = (5 * x**5 + 16 * x**3 + 3 * x) / 96
    g3 = (3 * x**7 + 19 * x**5 + 17 * x**3 - 15 * x) / 384
    g4 = (79 * x**9 + 776 * x**7 + 1482 * x**5 - 1920 * x**3 - 945 * x) / 92160
    return x + g1 / v + g2 / v**2 + g3 / v**3 + g4 / v**4


def t_quantile_975(df: Column) -> Column:
    """0.975 quantile of Student's t with ``df`` degrees of freedom.

    Up to 30 degrees of freedom the value comes from the table above. Beyond
    that the Cornish-Fisher expansion around the normal quantile
    (Abramowitz and Stegun 26.7.5) is accurate to better than 1e-7. NULL for
    fewer than one degree of freedom.
    """
    table = F.array(*[F.lit(v) for v in T_975_TABLE])
    x = F.lit(Z_975)
    v = df.cast("double")
    g1 = (x**3 + x) / 4
    g2 = (5 * x**5 + 16 * x**3 + 3 * x) / 96
    g3 = (3 * x**7 + 19 * x**5 + 17 * x**3 - 15 * x) / 384
    g4 = (79 * x**9 + 776 * x**7 + 1482 * x**5 - 1920 * x**3 - 945 * x) / 92160
    expansion = x + g1 / v + g2 / v**2 + g3 / v**3 + g4 / v**4
    return (
        F.when(df < 1, F.lit(None).cast("double"))
        .when(df <= len(T_975_TABLE), F.element_at(table, df.cast("int")))
        .otherwise(expansion)
    )
