"""Regression models that estimate undisclosed rents and impute missing areas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, ln

from dwellmart.market.rentals import IS_RENTAL, MIN_PLAUSIBLE_RENT
from dwellmart.models.training import (
    get_listings_with_recency,
    predict_with_prior,
    assign_split_role,
)
from dwellmart.operators.joins import lookup_join
from dwellmart.records.parsing import AMENITY_LABELS
from dwellmart.sources.inputs import read_table
from dwellmart.sources.workspace import checkpoint, new_work_dir

NUM_CATEGORY_FEATURES = 512
# Shrinkage strength: a zone with this many training listings has its effect halved.
ZONE_PRIOR = 3
# Clamp residuals to limit how much one misparsed amount can shift its zone effect.
MAX_RESIDUAL = 0.7
# Clamp the log prediction so the result is positive and finite for any input.
MAX_LOG = 50


@dataclass(frozen=True)
class LogLinearModel:
    """Ridge regression on the log of a positive target, plus a per-zone effect.

    `numbers` and `categories` map numeric and categorical feature names to SQL expressions. Zone cardinality is too
    high for one coefficient each, so zone effects are joined from a table of mean residuals, shrunk for small zones.
    Without training data, the prediction falls back to `prior`, a typical value for a mid-sized flat.
    """

    target: str
    prediction: str
    prior: float
    numbers: Mapping[str, str]
    categories: Mapping[str, str]

    def fit(self, listings: DataFrame, model_dir: str) -> None:
        """Fit the model on `listings` and save it to the new directory `model_dir`."""
        train_df = self._with_features(listings).withColumn("label", ln(self.target))
        regression = LinearRegression(regParam=0.005, solver="normal").fit(train_df)
        regression.save(f"{model_dir}/regression")
        effect_sql = f"sum({_clamp_sql('label - prediction', MAX_RESIDUAL)}) / (count(*) + {ZONE_PRIOR})"
        effects = (
            regression.transform(train_df)
            .groupBy("address_zone")
            .agg(expr(f"{effect_sql} AS zone_effect"))
        )
        effects.write.parquet(f"{model_dir}/zone_effects")

    def predict(self, listings: DataFrame, model_dir: str) -> DataFrame:
        """Add the prediction column to `listings` using the model saved in `model_dir`."""
        regression = LinearRegressionModel.load(f"{model_dir}/regression")
        reader = listings.sparkSession.read.schema(
            "address_zone string, zone_effect double"
        )
        joined = lookup_join(
            listings,
            reader.parquet(f"{model_dir}/zone_effects"),
            ["address_zone"],
            "left",
        )
        log_prediction_sql = _clamp_sql(
            "prediction + coalesce(zone_effect, 0)", MAX_LOG
        )
        scored = regression.transform(self._with_features(joined))
        return scored.selectExpr(
            *listings.columns, f"exp({log_prediction_sql}) AS {self.prediction}"
        )

    def fit_and_predict(self, listings: DataFrame, model_dir: str) -> DataFrame:
        """Fit on the listings with role `train` and score the rest with the saved model."""
        listings = checkpoint(listings)
        train_df = listings.filter("role = 'train'")
        inference_df = listings.filter("role != 'train'")
        if train_df.isEmpty():
            predictions = predict_with_prior(
                inference_df, self.prediction, self.prior, model_dir
            )
        else:
            self.fit(train_df, model_dir)
            predictions = self.predict(inference_df, model_dir)
        return predictions.select("listing_id", "role", self.target, self.prediction)

    def _with_features(self, listings: DataFrame) -> DataFrame:
        numeric = {
            f"number_{name}": f"coalesce(double({sql}), 0)"
            for name, sql in self.numbers.items()
        }
        categorical = {
            f"level_{name}": f"coalesce(string({sql}), '?')"
            for name, sql in self.categories.items()
        }
        inputs = listings.selectExpr(
            "*", *[f"{sql} AS {name}" for name, sql in (numeric | categorical).items()]
        )
        hasher = FeatureHasher(
            inputCols=list(categorical),
            outputCol="levels",
            numFeatures=NUM_CATEGORY_FEATURES,
        )
        return VectorAssembler(
            inputCols=[*numeric, "levels"], outputCol="features"
        ).transform(hasher.transform(inputs))


def _clamp_sql(sql: str, limit: float) -> str:
    return f"least(greatest({sql}, -{limit}), {limit})"


DWELLING_COLUMNS = (
    "address_zone",
    "unit_type",
    "room_qty",
    "dorms_qty",
    "baths_qty",
    "parking_qty",
)
_DWELLING_CATEGORIES = {
    "unit_type": "unit_type",
    # If the room count is missing, extract it from titles such as "Loft en Alquiler, 3 amb."
    "rooms": "coalesce(string(room_qty), regexp_extract(title_desc_short, '([0-9]+) amb'))",
    "dorms": "dorms_qty",
    "baths": "baths_qty",
    "parking": "parking_qty > 0",
}
# Areas outside this range were most likely misparsed, e.g. "45" as 4 or "45.5" as 455.
_AREA_IS_PLAUSIBLE = (
    "area_built BETWEEN 12 AND 70 * greatest(coalesce(room_qty, dorms_qty + 1L, 5), 1)"
)

RENT_MODEL = LogLinearModel(
    target="price_amt",
    prediction="predicted_amt",
    prior=350_000.0,
    numbers={
        "area": f"if({_AREA_IS_PLAUSIBLE}, ln(area_built / 60), 0)",
        "years": "unix_date(process_dt) / 365.25",
        **{name: name for name in AMENITY_LABELS},
    },
    categories={
        **_DWELLING_CATEGORIES,
        "rooms_without_area": f"if({_AREA_IS_PLAUSIBLE}, NULL, {_DWELLING_CATEGORIES['rooms']})",
        "condition": "property_conditions",
        "decade": "least(property_age DIV 10, 10)",
    },
)
AREA_MODEL = LogLinearModel(
    target="area_built",
    prediction="predicted_area",
    prior=60.0,
    numbers={},
    categories={
        **_DWELLING_CATEGORIES,
        "price": "concat_ws(' ', sell_or_rent_ind, price_amt_units, floor(3 * ln(price_amt)))",
        "charges": "concat_ws(' ', expenses_amt_units, floor(3 * ln(expenses_amt)))",
    },
)


def rent_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fair rent in ARS for recent rentals, as a price benchmark, and for rentals with no listed price."""
    rentals = get_listings_with_recency(
        read_table(spark, data_dir, "listing_history"),
        *DWELLING_COLUMNS,
        *AMENITY_LABELS,
        "title_desc_short",
        "property_conditions",
        "property_age",
        "area_built",
        "sell_or_rent_ind",
        "price_amt",
        "price_amt_units",
    ).filter(f"{IS_RENTAL} AND area_built > 0")
    is_labelled = f"price_amt_units = 'ARS' AND price_amt >= {MIN_PLAUSIBLE_RENT}"
    rentals = assign_split_role(rentals, is_labelled, "price_amt IS NULL", "unpriced")
    return RENT_MODEL.fit_and_predict(rentals, new_work_dir(spark, "rent_model"))


def missing_area_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing built areas, which would fail every area preference. Recent listings form the test set."""
    listings = get_listings_with_recency(
        read_table(spark, data_dir, "listing_history"),
        *DWELLING_COLUMNS,
        "title_desc_short",
        "area_built",
        "sell_or_rent_ind",
        "price_amt",
        "price_amt_units",
        "expenses_amt",
        "expenses_amt_units",
    )
    listings = assign_split_role(
        listings, "area_built > 0", "area_built IS NULL", "missing"
    )
    return AREA_MODEL.fit_and_predict(listings, new_work_dir(spark, "area_model"))
