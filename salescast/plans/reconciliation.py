"""One plan out of separate forecasts: figures of all levels that add up.

The company, its families, products, outlets and the families of each outlet are
forecast separately, so their figures disagree.  They are revised as little as
possible: weighted least squares, where a large forecast may move more than a
small one, under the condition that families add up to the company, products and
outlets' families to their family, and outlets' families to their outlet.

Every condition has a multiplier.  Those of outlets follow from those of
families, so only one small system over the families is left per month, whose
entries are sums over all outlets.  Products and outlets may be as many as they
like; families are expected to be a short list.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators.series import regroup_totals, to_series, zero_fill
from salescast.plans.forecasting import forecast_series
from salescast.session import work_dir
from salescast.sources import invoice_feed as feed
from salescast.sources import sinks
from salescast.sources.shipping import ship_by_value
from salescast.sources.tables import read_table

#: Keys of each level's members.
LEVELS = {"global": (), "family": ("family",), "product": ("family", "product_id"), "outlet": ("outlet_id",),
          "outlet_family": ("family", "outlet_id")}
MEMBER = ["level", "family", "product_id", "outlet_id"]
LEAST_WEIGHT = 0.001

ship_by_value(sys.modules[__name__])


def _family_multipliers(month: pd.DataFrame) -> pd.DataFrame:
    """Multipliers of one month's families: ``up`` towards the company, products and outlets."""
    n = len(month)
    column = {name: month[name].to_numpy(float) for name in
              ("base", "weight", "product_base", "product_weight", "cell_base", "cell_weight", "outlet_gap", "company_base", "company_weight")}
    place = {family: i for i, family in enumerate(month["f"])}
    shared = np.zeros((n, n))
    for i, row in enumerate(month["shared"]):
        for other in row:
            shared[i, place[other["f"]]] = other["value"]
    weight, one = column["weight"], np.eye(n)
    system = np.block([
        [np.array([[column["company_weight"][0] + weight.sum()]]), -weight[None, :], -weight[None, :]],
        [-weight[:, None], one * (weight + column["product_weight"]), one * weight],
        [-weight[:, None], one * weight, one * (weight + column["cell_weight"]) - shared]])
    gaps = np.concatenate([[column["company_base"][0] - column["base"].sum()], column["base"] - column["product_base"],
                           column["base"] - column["cell_base"] - column["outlet_gap"]])
    found = np.linalg.solve(system, gaps)
    return pd.DataFrame({"t": month["t"], "f": month["f"], "company": found[0], "products": found[1:n + 1], "cells": found[n + 1:]})


def reconciled(members: DataFrame) -> DataFrame:
    """``members`` with ``revised``, which adds up over all levels.

    ``members`` has ``level, family, product_id, outlet_id, t, base``; every
    family and outlet with members below it must be there.  Null keys are members
    like others.  Bases that add up already stay as they are.
    """
    # keys that are never null, for plain joins
    rows = members.select("*", F.greatest(F.abs("base"), F.lit(LEAST_WEIGHT)).alias("weight"),
                          F.coalesce(F.concat(F.lit("="), F.col("family")), F.lit("")).alias("f"),
                          F.coalesce(F.col("outlet_id").cast("string"), F.lit("")).alias("o"))
    level = {name: rows.filter(F.col("level") == name) for name in LEVELS}
    total = lambda name, by, out: level[name].groupBy("t", by).agg(F.sum("base").alias(f"{out}_base"), F.sum("weight").alias(f"{out}_weight"))

    cell = F.struct("f", "weight")
    outlets = (level["outlet_family"].groupBy("t", "o").agg(F.sum("base").alias("below"), F.sum("weight").alias("spread"), F.collect_list(cell).alias("cells"))
               .join(level["outlet"].select("t", "o", "base", "weight"), ["t", "o"])
               .select("t", "o", "cells", (F.col("base") - F.col("below")).alias("gap"), (F.col("weight") + F.col("spread")).alias("stiffness")))
    one = outlets.select("t", "cells", "gap", "stiffness", F.explode("cells").alias("a"))
    gaps = one.groupBy("t", F.col("a.f").alias("f")).agg(F.sum(F.col("a.weight") * F.col("gap") / F.col("stiffness")).alias("outlet_gap"))
    shared = (one.select("t", "a", "stiffness", F.explode("cells").alias("b"))
              .groupBy("t", F.col("a.f").alias("f"), F.col("b.f").alias("g"))
              .agg(F.sum(F.col("a.weight") * F.col("b.weight") / F.col("stiffness")).alias("value"))
              .groupBy("t", "f").agg(F.collect_list(F.struct(F.col("g").alias("f"), "value")).alias("shared")))
    company = level["global"].select("t", F.col("base").alias("company_base"), F.col("weight").alias("company_weight"))
    families = level["family"].select("t", "f", "base", "weight").join(company, "t")
    for part in (total("product", "f", "product"), total("outlet_family", "f", "cell"), gaps, shared):
        families = families.join(part, ["t", "f"])
    multipliers = families.groupBy("t").applyInPandas(_family_multipliers, "t int, f string, company double, products double, cells double")

    moved = (outlets.select("t", "o", "gap", "stiffness", F.inline("cells")).join(multipliers, ["t", "f"]).groupBy("t", "o")
             .agg(((F.first("gap") - F.sum(F.col("weight") * F.col("cells"))) / F.first("stiffness")).alias("outlet")))
    # the company's multiplier stands beside every family's
    whole = multipliers.groupBy("t").agg(F.first("company").alias("company"))
    push = {"global": F.col("company"), "family": F.col("products") + F.col("cells") - F.col("company"), "product": -F.col("products"),
            "outlet": F.col("outlet"), "outlet_family": -F.col("cells") - F.col("outlet")}
    joined = {"global": level["global"].join(whole, "t"), "family": level["family"].join(multipliers, ["t", "f"]),
              "product": level["product"].join(multipliers, ["t", "f"]), "outlet": level["outlet"].join(moved, ["t", "o"]),
              "outlet_family": level["outlet_family"].join(multipliers, ["t", "f"]).join(moved, ["t", "o"])}
    parts = [df.select(*MEMBER, "t", "base", (F.col("base") - F.col("weight") * push[name]).alias("revised")) for name, df in joined.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def level_series(totals: DataFrame) -> DataFrame:
    """Monthly sales of all members of all levels, from monthly totals by family, product and outlet.

    Months without sales count as zero.
    """
    types = dict(totals.dtypes)
    series = None
    for name, keys in LEVELS.items():
        grouped = regroup_totals(totals, list(keys))
        absent = [F.lit(None).cast(types[key]).alias(key) if key not in keys else F.col(key) for key in MEMBER[1:]]
        part = grouped.select(F.lit(name).alias("level"), *absent, "year", "month", "t", "amount_sum", "n_lines")
        series = part if series is None else series.union(part)
    return to_series(zero_fill(series, MEMBER, 1, feed.HISTORY_MONTHS, feed.ORIGIN_YEAR), MEMBER)


def level_forecasts(series: DataFrame) -> DataFrame:
    """Separate forecasts of all members; a missing forecast counts as 0.

    ``series`` is counted first, so it should be stored.
    """
    made = forecast_series(series, MEMBER, smoothing=None, n_rows=series.count()).forecast
    return made.select(*MEMBER, "t", F.coalesce("forecast", F.lit(0.0)).alias("base"))


def run_reconciled_forecast(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the plan of all levels as table ``plan``; returns the run folder."""
    run_id, run_dir = sinks.new_run_dir(out_dir)

    def stored(df: DataFrame, name: str) -> DataFrame:
        sinks.write_table(df, f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    kept = feed.kept_lines(read_table(spark, data_dir, "invoice_lines"), ("product_id", "outlet_id"))
    families = feed.product_family(read_table(spark, data_dir, "products"))
    totals = stored(feed.line_totals(kept, ["product_id", "outlet_id"]).join(families, "product_id", "left"), "_totals")
    series = stored(level_series(totals), "_series")
    stored(reconciled(stored(level_forecasts(series), "_separate")), "plan")
    sinks.commit_run(spark, out_dir, run_id)
    return run_dir


def reconciled_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the company, families, products, outlets and outlets' families that add up."""
    out = work_dir(spark, "reconciled_forecast")
    run_reconciled_forecast(spark, data_dir, out)
    return sinks.read_result(spark, out, "plan")
