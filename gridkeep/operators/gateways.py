"""Remote-access gateway records: flattening, pollability and polling work lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridkeep.functions.ordinals import with_ordinal

VPN_LANES = 5


def mask_bit_count(mask) -> F.Column:
    """Number of one bits of a dotted four-octet mask; NULL unless four integers 0-255."""
    parts = F.split(mask, r"\.")
    valid = (F.size(parts) == 4) & F.forall(
        parts, lambda p: p.rlike(r"^\d{1,3}$") & (p.try_cast("int") <= 255)
    )
    bits = F.aggregate(parts, F.lit(0), lambda acc, p: acc + F.bit_count(p.try_cast("int")))
    return F.when(mask.isNotNull() & valid, bits).cast("int")


def flatten_gateways(gateways: DataFrame) -> DataFrame:
    """One network row per gateway; the BACnet address is that of the first 'bacnet-ip' device."""
    bacnet = F.get(F.filter(F.col("devices"), lambda d: d["dataProtocol"]["publicId"] == "bacnet-ip"), 0)
    return gateways.select(
        "publicId",
        F.col("deviceId").alias("device_id"),
        F.col("activeVpnSession.vpnAddress").alias("vpn_address"),
        F.col("config.routerLan.network").alias("network"),
        F.col("config.routerLan.netMask").alias("net_mask"),
        mask_bit_count(F.col("config.routerLan.netMask")).alias("mask_bits"),
        bacnet["ipAddress"].alias("bacnet_ip"),
        F.coalesce(F.size("devices") > 0, F.lit(False)).alias("has_devices"),
    )


def filter_pollable_gateways(flat: DataFrame) -> DataFrame:
    """Gateways with devices, a building id, a BACnet address, a network, a mask and a VPN address."""
    return flat.where(
        F.col("has_devices")
        & F.col("device_id").isNotNull()
        & F.col("bacnet_ip").isNotNull()
        & F.col("network").isNotNull()
        & F.col("net_mask").isNotNull()
        & F.col("vpn_address").isNotNull()
    ).drop("has_devices")


def assign_lanes(pollable: DataFrame, lanes: int = VPN_LANES) -> DataFrame:
    """Lane i mod ``lanes`` for gateway i in ascending publicId order."""
    numbered = with_ordinal(pollable, ["publicId"], name="_i")
    return numbered.withColumn("lane", F.pmod(F.col("_i"), F.lit(lanes)).cast("int")).drop("_i")


def gateway_points(pollable: DataFrame, catalog: DataFrame, lanes: int = VPN_LANES) -> DataFrame:
    """Each pollable gateway with the catalog points of its building (inner join)."""
    g = assign_lanes(pollable, lanes).alias("g")
    c = catalog.alias("c")
    return g.join(c, F.col("g.device_id") == F.col("c.building_id"), "inner").select(
        F.col("g.lane").alias("lane"),
        F.col("g.publicId").alias("publicId"),
        F.col("c.building_id").alias("building_id"),
        F.col("g.bacnet_ip").alias("bacnet_ip"),
        F.col("g.vpn_address").alias("vpn_address"),
        F.col("c.file").alias("file"),
        F.col("c.row_no").alias("row_no"),
        F.col("c.name").alias("name"),
        F.col("c.type").alias("type"),
        F.col("c.object_id").alias("object_id"),
    )
