"""National address dump: enrichment, department reports, quality, duplicates and the change feed.

The dump is read with a declared all-text schema so that postcodes keep their
leading zeros. Rows sharing an ``id_bano`` are identical copies; reports that
count addresses first reduce the dump to one row per id (a distinct over the
few columns each report needs, so the shuffle carries only those).

The department of an address is the first two characters of its postcode
('20' groups Corsica and '97' the overseas departments; a postcode that lost
its leading zero gives a wrong code, kept as is).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.casts import plain_decimal
from comptoir.functions.codes import PROVENANCE_LABELS, department_code, provenance_label
from comptoir.functions.text import normalize_name, trim_upper
from comptoir.operators.graph import component_sizes, connected_components
from comptoir.operators.joins import join_dimension
from comptoir.operators.quarantine import Checked, quarantine
from comptoir.operators.relational import distinct_list, is_empty
from comptoir.operators.versions import latest_per_key, one_per_key
from comptoir.sources.schemas import ADDRESS_COLUMNS, ADDRESS_VALUES

# Postcode shape: exactly five ASCII digits.
POSTCODE_PATTERN = r"^[0-9]{5}\z"


def enrich_addresses(addresses: DataFrame) -> DataFrame:
    """Every address row with its department code and provenance label (NULL for unknown codes)."""
    return addresses.withColumns(
        {
            "code_departement": department_code("code_postal"),
            "libelle_source": provenance_label("code_source_bano"),
        }
    )


ADDRESS_ENRICHMENT_SQL = """
SELECT *, substr(code_postal, 1, 2) AS code_departement,
       CASE code_source_bano WHEN 'OSM' THEN 'OpenStreetMap' WHEN 'OD' THEN 'OpenData' WHEN 'O+O' THEN 'OpenData OSM'
                             WHEN 'CAD' THEN 'Cadastre' WHEN 'C+O' THEN 'Cadastre OSM' END AS libelle_source
FROM addresses
"""


def address_departments(addresses: DataFrame) -> DataFrame:
    """Distinct non-NULL department codes."""
    codes = addresses.select(department_code("code_postal").alias("code_departement"))
    return codes.filter(F.col("code_departement").isNotNull()).distinct()


ADDRESS_DEPARTMENTS_SQL = (
    "SELECT DISTINCT substr(code_postal, 1, 2) AS code_departement FROM addresses WHERE code_postal IS NOT NULL"
)


def department_list(addresses: DataFrame) -> DataFrame:
    """One row: the distinct department codes as one list sorted by code point."""
    codes = addresses.select(department_code("code_postal").alias("code"))
    return distinct_list(codes, "code", "departments")


def empty_selection_check(addresses: DataFrame, department: str) -> DataFrame:
    """One row: true when no address has the department code ``department`` (exact, case-sensitive)."""
    selected = addresses.filter(department_code("code_postal") == F.lit(department))
    return is_empty(selected)


def address_dedup(addresses: DataFrame) -> DataFrame:
    """One row per distinct address row (all columns compared, NULL equal to NULL)."""
    return addresses.distinct()


ADDRESS_DEDUP_SQL = "SELECT DISTINCT * FROM addresses"


def addresses_by_source(addresses: DataFrame) -> DataFrame:
    """Addresses per (department, provenance label), one count per address id."""
    per_id = addresses.select("id_bano", "code_postal", "code_source_bano").distinct()
    return per_id.groupBy(
        department_code("code_postal").alias("department"), provenance_label("code_source_bano").alias("label")
    ).agg(F.count(F.lit(1)).alias("addresses"))


ADDRESSES_BY_SOURCE_SQL = """
SELECT substr(code_postal, 1, 2) AS department,
       CASE code_source_bano WHEN 'OSM' THEN 'OpenStreetMap' WHEN 'OD' THEN 'OpenData' WHEN 'O+O' THEN 'OpenData OSM'
                             WHEN 'CAD' THEN 'Cadastre' WHEN 'C+O' THEN 'Cadastre OSM' END AS label,
       count(*) AS addresses
FROM (SELECT DISTINCT * FROM addresses) GROUP BY 1, 2
"""


def addresses_per_commune(addresses: DataFrame) -> DataFrame:
    """Addresses and distinct streets per (department, commune), commune and street trimmed and upper-cased."""
    per_id = addresses.select("id_bano", "code_postal", "nom_commune", "nom_voie").distinct()
    return per_id.groupBy(
        department_code("code_postal").alias("department"), trim_upper("nom_commune").alias("commune")
    ).agg(F.count(F.lit(1)).alias("addresses"), F.countDistinct(trim_upper("nom_voie")).alias("streets"))


ADDRESSES_PER_COMMUNE_SQL = """
SELECT substr(code_postal, 1, 2) AS department, upper(trim(nom_commune)) AS commune, count(*) AS addresses,
       count(DISTINCT upper(trim(nom_voie))) AS streets
FROM (SELECT DISTINCT * FROM addresses) GROUP BY 1, 2
"""


# ---------------------------------------------------------------- quality and coordinates


def coordinates() -> tuple[Column, Column, Column]:
    """Parsed latitude, longitude and whether the pair is usable."""
    lat = plain_decimal("latitude")
    lon = plain_decimal("longitude")
    usable = (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
        & ~((lat == 0.0) & (lon == 0.0))
    )
    return lat, lon, F.coalesce(usable, F.lit(False))


def address_quality_report(addresses: DataFrame) -> DataFrame:
    """Per department: addresses, bad postcodes, unknown provenance codes and unusable coordinates."""
    # The id identifies an address; copies are identical rows.
    per_id = addresses.select("id_bano", "code_postal", "code_source_bano", "latitude", "longitude").distinct()
    _, _, usable = coordinates()
    bad_postcode = F.col("code_postal").isNull() | ~F.col("code_postal").rlike(POSTCODE_PATTERN)
    unknown = ~F.coalesce(F.col("code_source_bano").isin(*PROVENANCE_LABELS), F.lit(False))
    return per_id.groupBy(department_code("code_postal").alias("department")).agg(
        F.count(F.lit(1)).alias("addresses"),
        F.count(F.when(bad_postcode, 1)).alias("bad_postcode"),
        F.count(F.when(unknown, 1)).alias("unknown_source"),
        F.count(F.when(~usable, 1)).alias("bad_coordinates"),
    )


_PLAIN_SQL = "CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN CAST(trim({c}) AS DOUBLE) END"
USABLE_SQL = (
    f"coalesce(({_PLAIN_SQL.format(c='latitude')} BETWEEN -90 AND 90) AND ({_PLAIN_SQL.format(c='longitude')} BETWEEN -180 AND 180)"
    f" AND NOT ({_PLAIN_SQL.format(c='latitude')} = 0 AND {_PLAIN_SQL.format(c='longitude')} = 0), false)"
)

ADDRESS_QUALITY_REPORT_SQL = f"""
SELECT substr(code_postal, 1, 2) AS department, count(*) AS addresses,
       count(*) FILTER (WHERE code_postal IS NULL OR NOT regexp_matches(code_postal, '^[0-9]{{5}}$')) AS bad_postcode,
       count(*) FILTER (WHERE code_source_bano IS NULL OR code_source_bano NOT IN ('OSM', 'OD', 'O+O', 'CAD', 'C+O')) AS unknown_source,
       count(*) FILTER (WHERE NOT {USABLE_SQL}) AS bad_coordinates
FROM (SELECT DISTINCT * FROM addresses) GROUP BY 1
"""


def parse_coordinates(addresses: DataFrame) -> Checked:
    """Usable coordinates as numbers (id_bano, lat, lon); the other addresses quarantined with their text."""
    lat, lon, usable = coordinates()
    per_id = addresses.select("id_bano", "latitude", "longitude").distinct()
    parsed = per_id.select("*", lat.alias("lat"), lon.alias("lon"), usable.alias("_usable"))
    checked = quarantine(parsed, F.col("_usable"))
    return Checked(
        checked.good.select("id_bano", "lat", "lon"),
        checked.quarantined.select("id_bano", "latitude", "longitude"),
        checked.rows,
    )


ADDRESS_COORDINATES_PARSE_SQL = f"""
SELECT id_bano, {_PLAIN_SQL.format(c='latitude')} AS lat, {_PLAIN_SQL.format(c='longitude')} AS lon
FROM (SELECT DISTINCT id_bano, latitude, longitude FROM addresses) WHERE {USABLE_SQL}
"""


# ---------------------------------------------------------------- duplicate groups


def address_links(addresses: DataFrame) -> DataFrame:
    """(id_bano, key) rows: the link keys each address carries.

    Two addresses sharing a key denote the same place: the same non-NULL
    postcode with the same normalised, non-empty house number and street, or
    the same coordinate texts when both are plain decimals and not both zero.
    """
    number = normalize_name("numero_voie")
    street = normalize_name("nom_voie")
    street_key = F.when(
        F.col("code_postal").isNotNull() & (number != "") & (street != ""),
        F.concat_ws("\u0001", F.lit("street"), F.col("code_postal"), number, street),
    )
    lat, lon = plain_decimal("latitude"), plain_decimal("longitude")
    point_key = F.when(
        lat.isNotNull() & lon.isNotNull() & ~((lat == 0.0) & (lon == 0.0)),
        F.concat_ws("\u0001", F.lit("point"), F.col("latitude"), F.col("longitude")),
    )
    keys = addresses.select("id_bano", F.explode(F.array(street_key, point_key)).alias("key"))
    return keys.filter(F.col("key").isNotNull())


def address_duplicate_groups(addresses: DataFrame) -> DataFrame:
    """Per address: the group of addresses linked to it transitively, its smallest id and its size."""
    # Copies of an address give the same id and the same links, which the components step de-duplicates.
    components = connected_components(addresses.select("id_bano"), address_links(addresses), "id_bano", "key")
    sized = component_sizes(components, "component", "group_size")
    return sized.select("id_bano", F.col("component").alias("group_id"), F.col("group_size").cast("bigint"))


# ---------------------------------------------------------------- change feed


def versioned_addresses(addresses: DataFrame) -> DataFrame:
    """Dump rows in change-feed shape, older than any change: no type, time or change id.

    Repeated dump rows are identical and tie on the (absent) version, so the
    latest-version step keeps one of them; no separate de-duplication is needed.
    """
    return addresses.select(
        "id_bano",
        F.lit(None).cast("string").alias("change_type"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        *ADDRESS_VALUES,
    )


def change_rows(changes: DataFrame) -> DataFrame:
    """Change-feed rows in the versioned shape; repeated rows of one change id are identical copies."""
    return changes.select("id_bano", "change_type", "changed_at", "change_id", *ADDRESS_VALUES)


def latest_address_versions(versions: DataFrame) -> DataFrame:
    """Per address id, the last version: latest change time, ties by the higher change id; the dump row last."""
    return latest_per_key(versions, ["id_bano"], ["changed_at", "change_id"], ["change_type", *ADDRESS_VALUES])


def present_addresses(latest: DataFrame) -> DataFrame:
    """Current address table from latest versions: deleted ids left out."""
    alive = F.coalesce(F.col("change_type") != F.lit("D"), F.lit(True))
    return latest.filter(alive).select(*ADDRESS_COLUMNS)


def merge_address_changes(addresses: DataFrame, changes: DataFrame) -> DataFrame:
    """The current address table after applying the whole change feed to the dump."""
    versions = versioned_addresses(addresses).unionByName(change_rows(changes))
    return present_addresses(latest_address_versions(versions))


ADDRESS_MASTER_MERGE_SQL = """
WITH v AS (
  SELECT id_bano, NULL AS change_type, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id,
         numero_voie, nom_voie, code_postal, nom_commune, code_source_bano, latitude, longitude
  FROM (SELECT DISTINCT * FROM addresses)
  UNION ALL
  SELECT DISTINCT id_bano, change_type, changed_at, change_id,
         numero_voie, nom_voie, code_postal, nom_commune, code_source_bano, latitude, longitude
  FROM address_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY id_bano ORDER BY changed_at DESC NULLS LAST, change_id DESC NULLS LAST) AS rn FROM v)
SELECT id_bano, numero_voie, nom_voie, code_postal, nom_commune, code_source_bano, latitude, longitude
FROM r WHERE rn = 1 AND coalesce(change_type, '') <> 'D'
"""


def address_history(addresses: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every address with the time from which and until which it was valid.

    The dump's values hold from an unknown start (NULL). Of several changes to
    an address at the same time the one with the highest id counts; a deletion
    ends a version and begins none.
    """
    counting = latest_per_key(change_rows(changes), ["id_bano", "changed_at"], ["change_id"], ["change_type", *ADDRESS_VALUES])
    versions = versioned_addresses(addresses).distinct().unionByName(counting)
    following = F.lead("changed_at").over(Window.partitionBy("id_bano").orderBy(F.asc_nulls_first("changed_at")))
    present = F.coalesce(F.col("change_type") != F.lit("D"), F.lit(True))
    return versions.withColumn("valid_to", following).filter(present).select(*ADDRESS_COLUMNS, F.col("changed_at").alias("valid_from"), "valid_to")


ADDRESS_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT id_bano, NULL AS change_type, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id,
         numero_voie, nom_voie, code_postal, nom_commune, code_source_bano, latitude, longitude FROM addresses
  UNION ALL
  SELECT DISTINCT id_bano, change_type, changed_at, change_id,
         numero_voie, nom_voie, code_postal, nom_commune, code_source_bano, latitude, longitude FROM address_changes),
c AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id_bano, changed_at ORDER BY change_id DESC) = 1),
h AS (SELECT *, lead(changed_at) OVER (PARTITION BY id_bano ORDER BY changed_at NULLS FIRST) AS valid_to FROM c)
SELECT id_bano, numero_voie, nom_voie, code_postal, nom_commune, code_source_bano, latitude, longitude, changed_at AS valid_from, valid_to
FROM h WHERE coalesce(change_type, '') <> 'D'
"""


def address_dump_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Addresses inserted, changed and deleted between two dumps; applying the rows to ``old`` gives ``new``.

    Values are compared as stored, NULL being equal to NULL only. ``changed``
    names the columns that differ. Repeated rows of a dump count once: removing
    them already brings the rows of one id together, and the join needs no
    further shuffle.
    """
    values = [c for c in new.columns if c != "id_bano"]
    side = lambda dump, name: one_per_key(dump, ["id_bano"]).select("id_bano", F.struct(*values).alias(name))
    both = side(old, "old").join(side(new, "new"), "id_bano", "full")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]
    change = F.when(F.col("old").isNull(), "I").when(F.col("new").isNull(), "D").otherwise("U")
    found = both.select("id_bano", change.alias("change_type"), "new.*", F.concat_ws(",", *differs).alias("changed"))
    found = found.filter("change_type <> 'U' OR changed <> ''")
    return found.withColumn("changed", F.when(F.col("change_type") == "U", F.col("changed")))


def _full_postcode(postcode: str) -> Column:
    """A postcode with the leading zero that four-digit ones have lost."""
    return F.when(F.col(postcode).rlike(r"^[0-9]{4}\z"), F.concat(F.lit("0"), F.col(postcode))).otherwise(F.col(postcode))


def order_geocoding(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every current order (orderid, zipcode, city) with the addresses of its department and commune and their mean position.

    Addresses are reduced to one row per commune before the join, so a large
    city multiplies no rows.
    """
    lat, lon, usable = coordinates()
    per_id = addresses.select("id_bano", "code_postal", "nom_commune", "latitude", "longitude").distinct()
    place = [department_code(_full_postcode("code_postal")).alias("department"), trim_upper("nom_commune").alias("commune")]
    # Summed as decimals, so that a mean does not depend on the order in which tasks end.
    mean = lambda degrees: F.try_divide(F.sum(F.when(usable, degrees.cast("decimal(28,12)"))).cast("double"), F.count(F.when(usable, 1)))
    communes = per_id.groupBy(*place).agg(F.count(F.lit(1)).alias("addresses"), mean(lat).alias("lat"), mean(lon).alias("lon"))
    placed = orders.select("orderid", department_code(_full_postcode("zipcode")).alias("department"), trim_upper("city").alias("commune"))
    found = join_dimension(placed, communes, ["department", "commune"], "left")
    return found.select("orderid", "department", F.coalesce("addresses", F.lit(0)).cast("bigint").alias("addresses"), "lat", "lon")


_MEAN_SQL = "CAST(sum(TRY_CAST(trim({c}) AS DECIMAL(28,12))) FILTER (WHERE " + USABLE_SQL + ") AS DOUBLE) / count(*) FILTER (WHERE " + USABLE_SQL + ")"
_DEPARTMENT_SQL = "substr(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}') THEN '0' || {c} ELSE {c} END, 1, 2)"
ORDER_GEOCODING_SQL = f"""
WITH c AS (
  SELECT {_DEPARTMENT_SQL.format(c='code_postal')} AS department, upper(trim(nom_commune)) AS commune, count(*) AS addresses,
         {_MEAN_SQL.replace('{c}', 'latitude')} AS lat, {_MEAN_SQL.replace('{c}', 'longitude')} AS lon
  FROM (SELECT DISTINCT * FROM addresses) GROUP BY 1, 2),
o AS (SELECT orderid, {_DEPARTMENT_SQL.format(c='zipcode')} AS department, upper(trim(city)) AS commune FROM (
        SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) AS rn FROM shop_orders) WHERE rn = 1)
SELECT o.orderid, o.department, CAST(coalesce(c.addresses, 0) AS BIGINT) AS addresses, c.lat, c.lon
FROM o LEFT JOIN c ON o.department = c.department AND o.commune = c.commune
"""


# Landing, CSV round trip and partitioned export return the dump unchanged (plus the department).
ADDRESS_LANDING_SQL = "SELECT * FROM addresses"
ADDRESS_CSV_ROUNDTRIP_SQL = "SELECT * FROM addresses"
ADDRESSES_PARTITIONED_EXPORT_SQL = "SELECT *, substr(code_postal, 1, 2) AS department FROM addresses"
DEPARTMENT_LIST_SQL = (
    "SELECT list_sort(list(DISTINCT substr(code_postal, 1, 2))) AS departments FROM addresses WHERE code_postal IS NOT NULL"
)
EMPTY_SELECTION_CHECK_SQL = "SELECT count(*) = 0 AS is_empty FROM addresses WHERE substr(code_postal, 1, 2) = '01'"


def address_change_activity(changes: DataFrame) -> DataFrame:
    """Per day of change time and change type: distinct changes and distinct addresses touched.

    Repeated rows of the feed count once (one row per change id), so the
    report measures the effective activity of the feed.
    """
    per_change = changes.select("change_id", "id_bano", "change_type", "changed_at").distinct()
    return per_change.groupBy(F.to_date("changed_at").alias("day"), "change_type").agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("id_bano").alias("addresses")
    )


ADDRESS_CHANGE_ACTIVITY_SQL = """
SELECT CAST(changed_at AS DATE) AS day, change_type, count(*) AS changes, count(DISTINCT id_bano) AS addresses
FROM (SELECT DISTINCT change_id, id_bano, change_type, changed_at FROM address_changes) GROUP BY 1, 2
"""
