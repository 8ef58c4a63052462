"""A copy of the shipment log for outsiders: pseudonyms, no free text, rare places hidden."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.functions.text import blank_if_null
from shipflow.functions.timestamps import text_date
from shipflow.session import written

#: Ids that a pair of city and industry needs for its city to be shown.
COMMON = 5
_BLOCK = 64


def pseudonym(party_id: Column, keys: DataFrame) -> Column:
    """HMAC-SHA256 of an id as hex text; ``keys`` comes from ``secret_keys``."""
    inner, outer = (keys.select(name).scalar() for name in ("inner", "outer"))
    once = F.unhex(F.sha2(F.concat(inner, party_id.cast("binary")), 256))
    return F.sha2(F.concat(outer, once), 256)


def secret_keys(spark, secret: bytes) -> DataFrame:
    """The two keys that follow from a secret, as a stored row: plans and event logs then never show them."""
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 bytes, or pseudonyms could be guessed")
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    pads = tuple(bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C))
    return written(spark.createDataFrame([pads], "inner binary, outer binary"), "pseudonym-keys")


def party_pseudonyms(log: DataFrame, keys: DataFrame) -> DataFrame:
    """(id, party): every id of the log and its pseudonym, for the log's owner only."""
    ids = log.select(F.explode(F.array(blank_if_null("src_id"), blank_if_null("trg_id"))).alias("id")).distinct()
    return ids.select("id", pseudonym(F.col("id"), keys).alias("party"))


def shareable_log(log: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per row of the log: pseudonyms, ship date, and city and industry of both parties.

    A city is '*' where fewer than COMMON ids share it together with the
    industry, counted over both roles.
    """
    place = lambda side: F.struct(blank_if_null(f"{side}_area_city").alias("city"), blank_if_null(f"{side}_industry_lv1").alias("industry"))
    places = log.select(F.inline(F.array(*[F.struct(blank_if_null(f"{s}_id").alias("id"), place(s).alias("place")) for s in ("src", "trg")])))
    common = written(places.distinct().groupBy("place").count().filter(F.col("count") >= COMMON).select("place"), "common-places")
    rows = log.select(*[x for s in ("src", "trg") for x in (pseudonym(blank_if_null(f"{s}_id"), keys).alias(f"{s}_party"), place(s).alias(s))],
                      text_date("ship_timestamp").alias("ship_date"))
    for side in ("src", "trg"):
        rows = rows.join(common.select(F.col("place").alias(side), F.lit(True).alias(f"{side}_common")), side, "left")
    city = lambda side: F.when(F.col(f"{side}_common"), F.col(f"{side}.city")).otherwise("*").alias(f"{side}_city")
    return rows.select("src_party", "trg_party", "ship_date", city("src"), F.col("src.industry").alias("src_industry"),
                       city("trg"), F.col("trg.industry").alias("trg_industry"))


# Reference SQL for all but the pseudonyms.
SHAREABLE_PLACES_SQL = f"""
WITH p AS (SELECT src_id AS id, coalesce(src_area_city, '') AS c, coalesce(src_industry_lv1, '') AS i FROM shipment_log
           UNION ALL SELECT trg_id, coalesce(trg_area_city, ''), coalesce(trg_industry_lv1, '') FROM shipment_log),
common AS (SELECT c, i FROM p GROUP BY c, i HAVING count(DISTINCT id) >= {COMMON})
SELECT CASE WHEN (coalesce(src_area_city, ''), coalesce(src_industry_lv1, '')) IN (SELECT (c, i) FROM common)
            THEN coalesce(src_area_city, '') ELSE '*' END AS src_city, coalesce(src_industry_lv1, '') AS src_industry,
       CASE WHEN (coalesce(trg_area_city, ''), coalesce(trg_industry_lv1, '')) IN (SELECT (c, i) FROM common)
            THEN coalesce(trg_area_city, '') ELSE '*' END AS trg_city, coalesce(trg_industry_lv1, '') AS trg_industry
FROM shipment_log
"""
