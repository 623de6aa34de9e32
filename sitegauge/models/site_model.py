"""A generalised linear model of site, season and one numeric feature, stored as plain tables.

Training rows are aggregated into weighted cells in one pass, so MLlib's iterations never rescan the facts.
Sites are target-encoded as their mean outcome shrunk towards the overall mean, which keeps the number of
coefficients independent of the number of sites. Scoring is a lookup join and a SQL expression, with no Python UDF.
"""

import json
import logging
import math
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.operators.lookup import Lookup
from sitegauge.sinks.files import write_parquet
from sitegauge.storage import checkpoint, checkpoint_with_metrics, read_text, write_text

log = logging.getLogger(__name__)

# SQL templates for each family's link function and its inverse, clamped where needed to stay finite.
LINK_FUNCTIONS = {
    "gaussian": ("{}", "{}"),
    "binomial": (
        "-ln(1 / greatest(least({}, 1 - 1e-9), 1e-9) - 1)",
        "1 / (1 + exp(-({})))",
    ),
    "poisson": ("ln(greatest({}, 1e-9))", "exp(greatest(least({}, 50), -50))"),
}

# Bin width used to discretise the feature when aggregating rows into cells.
FEATURE_STEP = 0.125

TERMS = {
    "site_level": "level",
    "deviation": "coalesce(offset, 0)",
    "deviation_squared": "coalesce(offset * offset, 0)",
    "feature_missing": "double(offset IS NULL)",
    "season_sine": "sin(month_of_year * pi() / 6)",
    "season_cosine": "cos(month_of_year * pi() / 6)",
}

SITES_SCHEMA = "site_key string, site_mean double, site_feature double"

# Normalise the join key so site names that differ only in case or surrounding spaces share statistics.
_SITE_KEY = "lower(trim(site)) AS site_key"


@dataclass(frozen=True)
class SiteModel:
    """A fitted model. Input rows require ``site``, ``month`` and a nullable numeric ``feature``.

    If the model falls back to predicting from site means alone, ``fallback_reason`` records why.
    """

    family: str
    overall_mean: float
    overall_feature: float
    intercept: float
    coefficients: dict[str, float]
    sites: Lookup
    max_deviation: float = 2
    fallback_reason: str | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, family: str, prior_rows: float, max_deviation: float = 2
    ) -> "SiteModel":
        """Fit a model to ``outcome``, smoothing each site with ``prior_rows`` pseudo-observations at the overall mean.

        A feature value more than ``max_deviation`` from its site's mean is assumed to be a placeholder or a data
        entry error. The row is still used, with its feature treated as missing.
        """
        binned_feature = f"rint(feature / {FEATURE_STEP}D) * {FEATURE_STEP}D AS feature"
        cells, metrics = checkpoint_with_metrics(
            df.groupBy(
                "site", F.month("month").alias("month_of_year"), F.expr(binned_feature)
            )
            .agg(F.count("*").alias("weight"), F.avg("outcome").alias("label"))
            .selectExpr(
                "*", _SITE_KEY, "if(feature IS NULL, 0, weight) AS feature_weight"
            ),
            mean=F.expr("coalesce(try_divide(sum(label * weight), sum(weight)), 0)"),
            feature=F.expr(
                "coalesce(try_divide(sum(feature * weight), sum(feature_weight)), 0)"
            ),
            varies=F.expr("max(label) - min(label) > 1e-9"),
        )
        mean = metrics["mean"]
        feature_mean = metrics["feature"]
        sites = cells.groupBy("site_key").agg(
            F.expr(
                f"(sum(label * weight) + {prior_rows * mean}D) / (sum(weight) + {prior_rows}D) AS site_mean"
            ),
            F.expr(
                "try_divide(sum(feature * weight), sum(feature_weight)) AS site_feature"
            ),
        )
        baseline = cls(
            family,
            mean,
            feature_mean,
            0.0,
            {"site_level": 1.0},
            Lookup(sites, ["site_key"]),
            max_deviation,
        )
        if metrics["row_count"] <= len(TERMS):
            reason = "there are no more cells than coefficients"
        elif not metrics["varies"]:
            reason = "the outcome does not vary"
        elif (model := baseline._refined(cells)) is baseline:
            reason = "the regression did not improve on them"
        else:
            return model
        log.warning("Predicting from the site means alone, because %s", reason)
        return replace(baseline, fallback_reason=reason)

    def _refined(self, cells: DataFrame) -> "SiteModel":
        """Return a copy fitted to ``cells``, or ``self`` if the fit diverges or does not reduce the error."""
        # Square-root weights stop one large group of duplicate rows from dominating the coefficients.
        terms = self._with_terms(cells).select(
            "label", F.sqrt("weight").alias("weight"), *TERMS
        )
        design = checkpoint(
            VectorAssembler(inputCols=list(TERMS), outputCol="features").transform(
                terms
            )
        )
        regression = GeneralizedLinearRegression(
            family=self.family, weightCol="weight", regParam=1e-4, tol=1e-3
        )
        try:
            fitted = regression.fit(design)
        except (Py4JJavaError, IllegalArgumentException) as error:
            # Divergence surfaces as a failed MLlib assertion or requirement. Re-raise any other error.
            if "assertion failed" not in str(error) and "requirement failed" not in str(
                error
            ):
                raise
            return self
        coefficients = dict(zip(TERMS, fitted.coefficients.toArray().tolist()))
        if not all(map(math.isfinite, [fitted.intercept, *coefficients.values()])):
            return self
        refined = replace(self, intercept=fitted.intercept, coefficients=coefficients)
        errors = design.selectExpr(
            *[
                f"sum(weight * pow(label - {model._formula()}, 2))"
                for model in (refined, self)
            ]
        )
        refined_error, baseline_error = errors.first()
        return refined if refined_error < baseline_error else self

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the expected outcome as ``prediction``. Unseen sites fall back to the overall means."""
        features = self._with_terms(
            df.selectExpr("*", _SITE_KEY, "month(month) AS month_of_year")
        )
        return features.selectExpr(*df.columns, f"{self._formula()} AS prediction")

    def save(self, path: str) -> None:
        """Save the model under ``path`` as a Parquet table of sites and a JSON file of parameters."""
        write_parquet(self.sites.rows, f"{path}/sites")
        params = {name: value for name, value in vars(self).items() if name != "sites"}
        write_text(
            self.sites.rows.sparkSession,
            f"{path}/model.json",
            json.dumps(params, indent=2),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SiteModel":
        """Load a model written by :meth:`save`."""
        sites = Lookup(
            spark.read.schema(SITES_SCHEMA).parquet(f"{path}/sites"), ["site_key"]
        )
        return cls(**json.loads(read_text(spark, f"{path}/model.json")), sites=sites)

    def _with_terms(self, df: DataFrame) -> DataFrame:
        """Add the :data:`TERMS` columns, using the site mean on the link scale and the site-centred feature."""
        level = LINK_FUNCTIONS[self.family][0].format(
            f"coalesce(site_mean, {self.overall_mean}D)"
        )
        deviation = f"feature - coalesce(site_feature, {self.overall_feature}D)"
        valid_deviation = (
            f"if(abs({deviation}) <= {self.max_deviation}, {deviation}, NULL)"
        )
        return (
            self.sites.join(df, "left")
            .selectExpr("*", f"{level} AS level", f"{valid_deviation} AS offset")
            .withColumns({name: F.expr(term) for name, term in TERMS.items()})
        )

    def _formula(self) -> str:
        """Return the prediction as a SQL expression over the terms."""
        linear_terms = [
            f"{self.intercept}D",
            *[f"{weight}D * {name}" for name, weight in self.coefficients.items()],
        ]
        return f"({LINK_FUNCTIONS[self.family][1].format(' + '.join(linear_terms))})"
