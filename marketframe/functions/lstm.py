"""Single-step LSTM volume model as a Spark expression.

A one-step LSTM from a zero state reduces to
``h_m = s(z_o) * tanh(s(z_i) * tanh(z_c))`` with ``z = x W + b``: the forget
gate and the recurrent weights have no effect.  The expression runs in the JVM
through ``aggregate`` over the unit index, so scoring needs no Python worker.

Weight layout (Keras order): ``kernel`` is 2 x 4u row-major, gate blocks i, f,
c, o; ``bias`` is 4u in the same blocks; ``dense_kernel`` holds u output
weights.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def safe_range(lo: Column, hi: Column) -> Column:
    """``hi - lo``, with a zero range counted as 1 so a constant scales to 0."""
    span = hi - lo
    return F.when(span == 0, F.lit(1.0)).otherwise(span)


def scale(v: Column, lo: Column, hi: Column) -> Column:
    """Min-max scaling without clipping."""
    return (v - lo) / safe_range(lo, hi)


def unscale(v: Column, lo: Column, hi: Column) -> Column:
    return v * safe_range(lo, hi) + lo


def unit_coefficients(kernel: Column, bias: Column, dense_kernel: Column,
                      num_units: Column) -> Column:
    """Per hidden unit, the weights one step needs, as an array of structs.

    Built once per model, it lets scoring walk the units without index
    arithmetic into the flat Keras arrays; the forget gate is left out.
    """
    u = num_units.cast("int")

    def unit(m: Column) -> Column:
        def w(row: int, block: int) -> Column:
            return F.get(kernel, u * (4 * row + block) + m)
        return F.struct(
            w(0, 0).alias("i0"), w(1, 0).alias("i1"), F.get(bias, m).alias("ib"),
            w(0, 2).alias("c0"), w(1, 2).alias("c1"), F.get(bias, u * 2 + m).alias("cb"),
            w(0, 3).alias("o0"), w(1, 3).alias("o1"), F.get(bias, u * 3 + m).alias("ob"),
            F.get(dense_kernel, m).alias("d"))

    return F.transform(F.sequence(F.lit(0), u - 1), unit)


def one_step_from_units(a0: Column, a1: Column, units: Column, dense_bias: Column) -> Column:
    """Scaled output for scaled inputs ``a0, a1`` from :func:`unit_coefficients`."""
    def add_unit(acc: Column, w: Column) -> Column:
        gate_i = _sigmoid(a0 * w["i0"] + a1 * w["i1"] + w["ib"])
        cell = F.tanh(a0 * w["c0"] + a1 * w["c1"] + w["cb"])
        gate_o = _sigmoid(a0 * w["o0"] + a1 * w["o1"] + w["ob"])
        return acc + gate_o * F.tanh(gate_i * cell) * w["d"]

    return F.aggregate(units, F.lit(0.0), add_unit) + dense_bias
