"""Feature specification and encoding: rebased codes, one-hot indicators, products, one vector.

A :class:`FeatureSpec` replaces hand-edited column lists. The preparation steps
(code rebasing and products) run inside an ``SQLTransformer`` stage, so a saved
pipeline scores raw rows after a reload.

One-hot width follows the largest code, not the number of levels: a column whose
largest (rebased) code is ``m`` gets ``m`` indicator slots for codes ``0..m-1`` and
code ``m`` is the all-zero baseline. A 0/1 flag therefore gets one slot that is 1
when the flag is 0. Codes above the fitted maximum fail at transform time.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat.functions.columns import drop_incomplete

FEATURES = "features"
LABEL = "label"


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns feed a linear model and how.

    ``categoricals`` become indicator slots (after subtracting ``offsets``),
    ``numerics`` enter as they are, and ``products`` add named interaction terms.
    Slots are ordered categoricals, numerics, products.
    """

    label: str
    categoricals: tuple[str, ...] = ()
    numerics: tuple[str, ...] = ()
    products: tuple[tuple[str, tuple[str, ...]], ...] = ()
    offsets: tuple[tuple[str, int], ...] = field(default=())

    def offset(self, col: str) -> int:
        return dict(self.offsets).get(col, 0)

    @property
    def used_columns(self) -> list[str]:
        """Raw columns the spec reads (besides the label); rows with a null here are not model rows."""
        cols: list[str] = []
        for c in (*self.categoricals, *self.numerics, *(f for _, fs in self.products for f in fs)):
            if c not in cols:
                cols.append(c)
        return cols

    @property
    def assembled_inputs(self) -> list[str]:
        return [f"{c}_vec" for c in self.categoricals] + list(self.numerics) + [n for n, _ in self.products]

    def with_products(self, products: tuple[tuple[str, tuple[str, ...]], ...]) -> FeatureSpec:
        return replace(self, products=products)

    def without(self, *cols: str) -> FeatureSpec:
        """The spec minus whole variables (categorical, numeric or product names)."""
        return replace(self,
                       categoricals=tuple(c for c in self.categoricals if c not in cols),
                       numerics=tuple(c for c in self.numerics if c not in cols),
                       products=tuple(p for p in self.products if p[0] not in cols))

    def variables(self) -> list[str]:
        return list(self.categoricals) + list(self.numerics) + [n for n, _ in self.products]


def preparation_statement(spec: FeatureSpec) -> str:
    """SQL for the leading pipeline stage: rebased codes as doubles and product terms."""
    exprs = [f"CAST(`{c}` - {spec.offset(c)} AS DOUBLE) AS `{c}_code`" for c in spec.categoricals]
    exprs += [f"CAST({' * '.join(f'`{f}`' for f in fs)} AS DOUBLE) AS `{name}`" for name, fs in spec.products]
    if not exprs:
        return "SELECT * FROM __THIS__"
    return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"


def model_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rows usable by the model: no null in any column the spec reads."""
    return drop_incomplete(df, spec.used_columns)


def with_label(df: DataFrame, spec: FeatureSpec, label_expr=None) -> DataFrame:
    """Add the double ``label`` column (the spec's label, or a transformed one)."""
    expr = label_expr if label_expr is not None else F.col(spec.label).cast("double")
    return df.withColumn(LABEL, expr)


def fit_encoding(rows: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """Fit the preparation, one-hot and assembly stages on ``rows`` (one pass for the code maxima)."""
    prep = SQLTransformer(statement=preparation_statement(spec))
    stages = [prep]
    if spec.categoricals:
        ohe = OneHotEncoder(inputCols=[f"{c}_code" for c in spec.categoricals],
                            outputCols=[f"{c}_vec" for c in spec.categoricals],
                            dropLast=True, handleInvalid="error")
        stages.append(ohe.fit(prep.transform(rows)))
    stages.append(VectorAssembler(inputCols=spec.assembled_inputs, outputCol=FEATURES, handleInvalid="error"))
    return PipelineModel(stages=stages)


def category_sizes(encoding: PipelineModel, spec: FeatureSpec) -> dict[str, int]:
    """Number of indicator slots per categorical (largest rebased code)."""
    if not spec.categoricals:
        return {}
    ohe = encoding.stages[1]
    return {c: int(s) - 1 for c, s in zip(spec.categoricals, ohe.categorySizes)}


def slot_layout(spec: FeatureSpec, sizes: dict[str, int]) -> list[tuple[int, str, int | None]]:
    """(slot, variable, level) for every vector slot; level is the rebased code of an indicator."""
    out: list[tuple[int, str, int | None]] = []
    for c in spec.categoricals:
        for level in range(sizes[c]):
            out.append((len(out), c, level))
    for c in list(spec.numerics) + [n for n, _ in spec.products]:
        out.append((len(out), c, None))
    return out


def within_domain(df: DataFrame, spec: FeatureSpec, sizes: dict[str, int]) -> DataFrame:
    """Rows whose codes lie in the fitted domain (rebased code in 0..m)."""
    cond = F.lit(True)
    for c in spec.categoricals:
        code = F.col(c) - F.lit(spec.offset(c))
        cond = cond & code.between(0, sizes[c])
    return df.filter(cond)


def features_as_array(df: DataFrame, col: str = FEATURES) -> DataFrame:
    return df.withColumn(col, vector_to_array(F.col(col)))
