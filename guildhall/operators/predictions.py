"""Models that predict values missing from the report: order completion time and product type."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.functions.dates import timestamp_ntz_literal
from guildhall.functions.orders import normalize_category, completion_days
from guildhall.sources.scratch import Scratch

# Shrinkage pseudo-counts: each effect is estimated as if there were this many extra orders with zero effect.
PRIOR_ORDERS = {"category": 2, "craftsman_id": 3, "product_id": 10}

# Number of feature hashing buckets in the product type model, which caps the number of weights per category.
NUM_TYPE_FEATURES = 1 << 15
# Additive smoothing: the pseudo-count added to every feature in every category.
SMOOTHING = 0.05


@dataclass(frozen=True)
class CompletionModel:
    """Additive model of log(1 + days): an intercept plus category, craftsman and product effects.

    Effects are stored as tables rather than an in-memory vector, so the model scales to a billion products.
    Completion times are right-skewed; the mean of their logarithm tracks their median, which minimizes
    absolute error.
    """

    base: float
    product_effects: DataFrame
    craftsman_effects: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, products: DataFrame, scratch: Scratch
    ) -> CompletionModel:
        """Fit each effect in turn to the residuals of log(1 + `actual_days`) left by the previous effects.

        The training data is scanned once and aggregated per product and craftsman. Each category effect is
        added to the effect of every product in that category, including products with no orders.
        """
        categories = products.select(
            "product_id", normalize_category().alias("category")
        )
        stats = scratch.keep(
            train_df.groupBy("product_id", "craftsman_id")
            .agg(
                F.count("*").alias("orders"),
                F.sum(F.log1p("actual_days")).alias("log_days"),
            )
            .join(categories, "product_id", "left")
        )
        intercept = stats.agg(F.sum("log_days") / F.sum("orders")).first()[0] or 0.0
        stats = stats.withColumn("score", F.lit(intercept))
        effects = {}
        for feature, pseudo_count in PRIOR_ORDERS.items():
            residual_sum = F.sum(F.col("log_days") - F.col("orders") * F.col("score"))
            effect = (residual_sum / (F.sum("orders") + pseudo_count)).alias("effect")
            effects[feature] = scratch.keep(
                stats.filter(F.isnotnull(feature)).groupBy(feature).agg(effect)
            )
            stats = _add_effect(stats, effects[feature], feature)

        category_effects = categories.join(effects["category"], "category").drop(
            "category"
        )
        product_effects = (
            category_effects.unionByName(effects["product_id"])
            .groupBy("product_id")
            .agg(F.sum("effect").alias("effect"))
        )
        return cls(intercept, scratch.keep(product_effects), effects["craftsman_id"])

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add `predicted_days`. An unknown or null product or craftsman contributes zero effect."""
        scored = _add_effect(
            orders.withColumn("score", F.lit(self.base)),
            self.product_effects,
            "product_id",
        )
        scored = _add_effect(scored, self.craftsman_effects, "craftsman_id")
        return scored.withColumn(
            "predicted_days", F.greatest(F.expm1("score"), F.lit(0.0))
        ).drop("score")


def _add_effect(df: DataFrame, effects: DataFrame, feature: str) -> DataFrame:
    score = F.col("score") + F.zeroifnull("effect")
    return df.join(effects, feature, "left").withColumn("score", score).drop("effect")


def predict_completion_days(
    orders: DataFrame, products: DataFrame, cutoff: date, scratch: Scratch
) -> DataFrame:
    """Train on orders completed before `cutoff` and predict completion days for orders created on or after it."""
    orders = orders.withColumn(
        "actual_days", F.when(completion_days() >= 0, completion_days())
    )
    train_df = orders.filter(
        F.isnotnull("actual_days") & (F.col("order_completion_date") < cutoff)
    )
    model = CompletionModel.fit(train_df, products, scratch)
    predictions = model.predict(orders.filter(F.col("order_created_date") >= cutoff))
    return predictions.select("order_id", "predicted_days", "actual_days")


def _product_terms() -> Column:
    """Return a product's distinct terms: all name tokens (prefixed), all description tokens and a price bucket."""

    def tokenize(column: str) -> Column:
        return F.regexp_extract_all(
            F.lower(F.coalesce(column, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
        )

    name_tokens = F.transform(
        tokenize("product_name"), lambda token: F.concat(F.lit("name:"), token)
    )
    price_bucket = F.concat_ws(
        ":", F.lit("price"), F.floor(2 * F.log1p("product_price"))
    )
    return F.array_distinct(
        F.concat(name_tokens, tokenize("product_description"), F.array(price_bucket))
    )


@dataclass(frozen=True)
class ProductTypeModel:
    """Naive Bayes classifier that predicts `given_type` from hashed `terms`.

    Feature hashing makes the model size independent of the vocabulary size. Types are free text with unbounded
    cardinality, so the weights are stored as a sparse table with one row per observed feature and type pair.
    """

    num_features: int
    commonest_type: str | None
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        scratch: Scratch,
        num_features: int = NUM_TYPE_FEATURES,
    ) -> ProductTypeModel:
        """Fit from counts per feature and type in a single scan. Each training row must have at least one term."""
        counts = scratch.keep(
            train_df.select(
                F.col("given_type").alias("type"),
                F.posexplode("terms").alias("place", "term"),
            )
            .groupBy("type", _hash_term(num_features))
            .agg(
                F.count("*").alias("uses"),
                F.count_if(F.col("place") == 0).alias("products"),
            )
        )
        unseen_log_prob = F.log(
            SMOOTHING / (F.sum("uses") + SMOOTHING * num_features)
        ).alias("unseen")
        type_stats = scratch.keep(
            counts.groupBy("type").agg(
                F.log(F.sum("products")).alias("prior"), unseen_log_prob
            )
        )
        log_gain = F.log1p(F.col("uses") / SMOOTHING).alias("gain")
        weights = scratch.keep(
            counts.join(type_stats, "type").select(
                "feature", "type", "prior", "unseen", log_gain
            )
        )
        return cls(
            num_features,
            type_stats.agg(F.max(F.struct("prior", "type")).type).first()[0],
            weights,
        )

    def predict(self, products: DataFrame) -> DataFrame:
        """Add `predicted_type`: the most likely type sharing a feature with the product, or else the majority class."""
        score = F.col("prior") + F.col("n_terms") * F.col("unseen") + F.col("gain")
        predictions = (
            products.select(
                "product_id",
                F.size("terms").alias("n_terms"),
                F.explode("terms").alias("term"),
            )
            .select("product_id", "n_terms", _hash_term(self.num_features))
            .join(self.weights, "feature")
            .groupBy("product_id", "n_terms", "type", "prior", "unseen")
            .agg(F.sum("gain").alias("gain"))
            .groupBy("product_id")
            .agg(
                F.max(F.struct(F.round(score, 6), "type")).type.alias("predicted_type")
            )
        )
        predicted_type = F.coalesce("predicted_type", F.lit(self.commonest_type))
        return products.join(predictions, "product_id", "left").withColumn(
            "predicted_type", predicted_type
        )


def _hash_term(num_features: int) -> Column:
    return F.pmod(F.xxhash64("term"), F.lit(num_features)).alias("feature")


def predict_product_type(
    products: DataFrame,
    cutoff: datetime,
    scratch: Scratch,
    num_features: int = NUM_TYPE_FEATURES,
) -> DataFrame:
    """Train on labelled products loaded before `cutoff` and predict a type for all other products."""
    products = products.withColumns(
        {"given_type": normalize_category(), "terms": _product_terms()}
    )
    is_train = F.isnotnull("given_type") & (
        F.col("load_dttm") < timestamp_ntz_literal(cutoff)
    )
    model = ProductTypeModel.fit(products.filter(is_train), scratch, num_features)
    return model.predict(products.filter(~is_train)).select(
        "product_id", "predicted_type", "given_type"
    )
