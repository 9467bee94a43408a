"""Feature sets of the daily demand models.

Codes published 1-based (season, mnth, weathersit) are rebased to start at 0;
the products are weather interaction terms.
"""

from __future__ import annotations

from dockstat.operators.encode import FeatureSpec

# Codes published 1-based that the models rebase to start at 0.
CODE_OFFSETS = (("season", 1), ("mnth", 1), ("weathersit", 1))

# Pairwise weather products: temp*hum, temp*windspeed, hum*windspeed.
PAIR_TERMS = (("th", ("temp", "hum")), ("tw", ("temp", "windspeed")), ("hw", ("hum", "windspeed")))

CATEGORICALS = ("season", "yr", "mnth", "holiday", "weekday", "workingday", "weathersit")
WEATHER = ("temp", "atemp", "hum", "windspeed")

# The final model: calendar indicators, weather and their pairwise products.
FINAL_SPEC = FeatureSpec(label="cnt", categoricals=("yr", "mnth", "weekday", "weathersit"),
                         numerics=("temp", "hum", "windspeed"), products=PAIR_TERMS, offsets=CODE_OFFSETS)

# The final model without products.
BASE_SPEC = FINAL_SPEC.with_products(())

# Every calendar code and weather measure.
ALL_SPEC = FeatureSpec(label="cnt", categoricals=CATEGORICALS, numerics=WEATHER, offsets=CODE_OFFSETS)

# Working-day flag and felt temperature, with the triple weather product.
REDUCED_SPEC = FeatureSpec(label="cnt", categoricals=("yr", "mnth", "workingday", "weathersit"),
                           numerics=("atemp", "hum", "windspeed"),
                           products=(("thw", ("atemp", "hum", "windspeed")),), offsets=CODE_OFFSETS)

# The same for hourly demand.
HOURLY_REDUCED_SPEC = FeatureSpec(label="cnt", categoricals=("yr", "mnth", "hr", "workingday", "weathersit"),
                                  numerics=REDUCED_SPEC.numerics, products=REDUCED_SPEC.products, offsets=CODE_OFFSETS)

# Feature sets set side by side by the comparison and experiment jobs.
RUN_SPECS = {"all": ALL_SPEC, "base": BASE_SPEC, "final": FINAL_SPEC, "reduced": REDUCED_SPEC}
