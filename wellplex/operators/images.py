"""From manifest sites to channel planes and five-plane site stacks.

The object store is read as a table keyed by URL. Only ``url`` (and
``size`` where needed) take part in lookups that need no pixels, so image
bodies are pruned from those scans; bodies move only when planes are
decoded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellplex.functions.keys import STACK_CHANNELS, bucket_and_key, channel_url, repaired_channel_url
from wellplex.sources import images as I
from wellplex.sources.tables import CHANNELS

CHECK_ORDER = [I.MISSING, I.EMPTY, I.DECODE_ERROR, I.NOT_2D]


def channel_rows(sites: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (site, channel) with the channel URL, in manifest order."""
    arr = F.array(*[F.struct(F.lit(c).alias("channel"), F.col(f"s3_Orig{c}").alias("url")) for c in CHANNELS])
    return sites.select(*keys, F.explode(arr).alias("_c")).select(*keys, "_c.channel", "_c.url")


def wanted_urls(manifest: DataFrame) -> DataFrame:
    """Distinct non-null channel URLs of a manifest."""
    return channel_rows(manifest, []).select("url").where(F.col("url").isNotNull()).distinct()


def lookup_objects(urls: DataFrame, objects: DataFrame) -> DataFrame:
    """Status, length and body of each wanted URL in the object store."""
    o = objects.select("url", "content")
    j = urls.join(o.hint("merge"), "url", "left")
    n = F.octet_length("content").cast("long")
    status = F.when(F.col("content").isNull(), F.lit("not_found")).when(n == 0, F.lit(I.EMPTY)).otherwise(F.lit(I.OK))
    return j.select("url", status.alias("status"), n.alias("n_bytes"), F.when(n > 0, F.col("content")).alias("content"))


def missing_objects(manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """(site, channel) rows whose URL is null or not in the store."""
    rows = channel_rows(manifest, ["id"])
    present = objects.select("url")
    return rows.join(present, "url", "left_anti").select("id", "channel", "url")


def with_image_sizes(load_data: DataFrame, objects: DataFrame) -> DataFrame:
    """Distinct site rows with the number of their images found and missing, and the bytes of those found."""
    sites = load_data.distinct()
    urls = sites.select("*", F.explode(F.array(*[channel_url(c) for c in CHANNELS])).alias("url"))
    found = urls.join(objects.select("url", "size").hint("merge"), "url", "left")
    return found.groupBy(*load_data.columns).agg(
        F.count("size").alias("n_images"), F.count_if(F.col("size").isNull()).alias("n_missing"), F.sum("size").alias("n_bytes")
    )


def store_audit(objects: DataFrame, load_data: DataFrame) -> DataFrame:
    """Per object: length, whether shorter than its reported size, and
    whether a site names it as written or only after adding a missing slash."""
    pairs = []
    for c in CHANNELS:
        ok = F.col(f"PathName_Orig{c}").isNotNull() & F.col(f"FileName_Orig{c}").isNotNull()
        pairs.append(F.when(ok, F.struct(channel_url(c).alias("plain"), repaired_channel_url(c).alias("repaired"))))
    urls = load_data.select(F.explode(F.array(*pairs)).alias("u")).where(F.col("u").isNotNull())
    plain = urls.select(F.col("u.plain").alias("url")).distinct().withColumn("named_plain", F.lit(True))
    repaired = urls.select(F.col("u.repaired").alias("url")).distinct().withColumn("named_repaired", F.lit(True))
    o = objects.select("url", F.octet_length("content").cast("long").alias("n_bytes"), "size")
    # Merged, not broadcast: the URLs are many times larger than the compressed names they are made of.
    j = o.join(plain.hint("merge"), "url", "left").join(repaired.hint("merge"), "url", "left")
    return j.select(
        "url",
        "n_bytes",
        "size",
        (F.col("n_bytes") < F.col("size")).alias("short"),
        F.coalesce("named_plain", F.lit(False)).alias("named_plain"),
        F.coalesce("named_repaired", F.lit(False)).alias("named_repaired"),
    )


def bucket_keys(objects: DataFrame) -> DataFrame:
    bucket, key = bucket_and_key("url")
    return objects.select("url", bucket.alias("bucket"), key.alias("key"))


def channel_planes(manifest: DataFrame, objects: DataFrame, keys: list[str], with_pixels: bool = True) -> DataFrame:
    """Decode the image of every (site, channel) of a manifest.

    Each distinct URL is decoded once, next to its bytes; only decoded
    planes are joined back to the sites that name them. Without pixels, images are
    decoded where they are read, so their bytes are never shuffled or sorted, and
    the few bytes left of each are hashed, so the many site rows aren't sorted either.
    """
    rows = channel_rows(manifest, keys)
    if with_pixels:
        urls = rows.select("url").where(F.col("url").isNotNull()).distinct()
        bodies = urls.hint("merge").join(objects.select("url", "content"), "url")
        decoded = bodies.select("url", I.decode_plane("content").alias("p")).hint("merge")
    else:
        decoded = objects.select("url", I.decode_shape("content").alias("p")).hint("shuffle_hash")
    j = rows.join(decoded, "url", "left")
    status = F.coalesce(F.col("p.status"), F.lit(I.MISSING))
    fields = [F.col("p.height").alias("height"), F.col("p.width").alias("width")]
    if with_pixels:
        fields.append(F.col("p.pixels").alias("pixels"))
    return j.select(*keys, "channel", "url", status.alias("status"), *fields)


def site_shape_checks(planes: DataFrame) -> DataFrame:
    """Per site: planes ok, planes with more than one page, and distinct
    (height, width) among ok planes; ok when 2-D and of one size."""
    ok_shape = F.when(F.col("status") == I.OK, F.struct("height", "width"))
    agg = planes.groupBy("id").agg(
        F.count_if(F.col("status") == I.OK).alias("n_ok"),
        F.count_if(F.col("status") == I.NOT_2D).alias("n_not_2d"),
        F.count_distinct(ok_shape).alias("n_shapes"),
    )
    return agg.withColumn("ok", (F.col("n_not_2d") == 0) & (F.col("n_shapes") <= 1))


def batch_shape_checks(site_checks: DataFrame, planes: DataFrame, batched: DataFrame) -> DataFrame:
    """Sites whose stack differs in height or width from the first stack
    (lowest index in batch) of their work batch, one row per differing axis."""
    shapes = planes.where(F.col("status") == I.OK).groupBy("id").agg(
        F.first("height").alias("height"), F.first("width").alias("width")
    )
    stacks = site_checks.where((F.col("n_ok") == 5) & F.col("ok")).select("id").join(shapes, "id")
    stacks = stacks.join(batched.select("id", "snakemake_batch", "index"), "id")
    ref = stacks.groupBy("snakemake_batch").agg(
        F.min_by(F.struct("height", "width"), "index").alias("_ref")
    )
    j = stacks.join(ref, "snakemake_batch")
    axes = F.array(
        F.struct(F.lit(1).alias("axis"), F.col("_ref.height").alias("expected"), F.col("height").alias("actual")),
        F.struct(F.lit(2).alias("axis"), F.col("_ref.width").alias("expected"), F.col("width").alias("actual")),
    )
    out = j.select("snakemake_batch", "id", F.explode(axes).alias("a")).select(
        "snakemake_batch", "id", "a.axis", "a.expected", "a.actual"
    )
    return out.where(F.col("expected") != F.col("actual"))


def site_stacks(planes: DataFrame, keys: list[str], together: list[str] | None = None) -> DataFrame:
    """Assemble five planes per site into one stack in DNA, AGP, ER, Mito,
    RNA order, or name the first failing check.

    The group per site is bounded by its five planes. Stacks that are equal in ``together``, some of the keys, are
    made in one task, so that storing them by these columns writes one file each and not one for every task.
    """
    planes = planes.repartition(*together) if together else planes
    pos = F.array_position(F.array(*[F.lit(c) for c in STACK_CHANNELS]), F.col("channel"))
    rank = reduce(
        lambda acc, i_s: acc.when(F.col("status") == i_s[1], F.lit(i_s[0])),
        list(enumerate(CHECK_ORDER))[1:],
        F.when(F.col("status") == CHECK_ORDER[0], F.lit(0)),
    )
    p = planes.select(*keys, pos.alias("_pos"), "status", rank.alias("_rank"), "height", "width", "pixels")
    agg = p.groupBy(*keys).agg(
        F.min("_rank").alias("_first_bad"),
        F.count_distinct(F.when(F.col("status") == I.OK, F.struct("height", "width"))).alias("_n_shapes"),
        F.array_sort(F.collect_list(F.struct("_pos", "height", "width", "pixels"))).alias("_planes"),
    )
    order = F.array(*[F.lit(s) for s in CHECK_ORDER])
    status = (
        F.when(F.col("_first_bad").isNotNull(), F.get(order, F.col("_first_bad")))
        .when(F.col("_n_shapes") > 1, F.lit(I.SHAPE_MISMATCH))
        .otherwise(F.lit(I.OK))
    )
    ok = status == I.OK
    return agg.select(
        *keys,
        status.alias("status"),
        F.when(ok, F.get("_planes", 0).getField("height")).alias("height"),
        F.when(ok, F.get("_planes", 0).getField("width")).alias("width"),
        F.when(ok, F.flatten(F.transform("_planes", lambda x: x.getField("pixels")))).alias("stack"),
    )
