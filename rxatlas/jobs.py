"""Entry points: one function per analysis, taking a session and the folder of input tables.

Each returns a lazy DataFrame with the analysis' default parameters; call the function in
``rxatlas.plans`` directly to change them. Jobs that write (table loads, CSV, GeoJSON, streams)
put their output in a fresh folder below the cluster's shared folder (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rxatlas.operators.materialize import materialize
from rxatlas.operators.stats import describe_approx, describe_numeric
from rxatlas.operators.stats import null_profile as _null_profile
from rxatlas.plans import association, comparison, crosswalk, deaths, deliveries, drug_effects, drug_spelling, hot_spots, loads, map_page, maps
from rxatlas.plans import neighbours, patients, prescribing, providers, quality, regions, small_counts, yearly
from rxatlas.session import fresh_output_dir
from rxatlas.sources.files import read_indexed_csv, write_geojson_features, write_indexed_csv
from rxatlas.sources.tables import read_versioned_table, replace_table
from rxatlas.streaming import county_rates, overdose
from rxatlas.tables import Tables

PRESCRIPTION_MEASURES = ["total_claim_count", "total_day_supply", "total_drug_cost", "bene_count"]


def _t(spark: SparkSession, path: str) -> Tables:
    return Tables(spark, path)


def over_tables(analysis: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """``analysis`` with its default parameters, as a function of a session and the folder of input tables."""

    def job(spark: SparkSession, path: str) -> DataFrame:
        return analysis(_t(spark, path))

    job.__name__, job.__doc__ = analysis.__name__, analysis.__doc__
    return job


# ZIP to county lookups
zip_to_county = over_tables(crosswalk.zip_to_county)
zip_to_county_single = over_tables(crosswalk.zip_to_county_single)
zip_to_county_overall = over_tables(crosswalk.zip_to_county_overall)
zip_to_populated_county = over_tables(crosswalk.zip_to_populated_county)


# County prescribing rates
county_opioid_rate = over_tables(prescribing.county_opioid_rate)
county_opioid_rate_unique_drugs = over_tables(prescribing.county_opioid_rate_unique_drugs)
county_opioid_rate_draft = over_tables(prescribing.county_opioid_rate_draft)
county_generic_rate = over_tables(prescribing.county_generic_rate)
high_prescribing_counties = over_tables(prescribing.high_prescribing_counties)
zip_generic_claims = over_tables(prescribing.zip_generic_claims)
opioid_county_coverage = over_tables(prescribing.opioid_county_coverage)


# Overdose deaths
overdose_reports_current = over_tables(deaths.overdose_reports_current)
county_death_rate = over_tables(deaths.county_death_rate)
county_death_rate_typed = over_tables(deaths.county_death_rate_typed)
county_death_percent = over_tables(deaths.county_death_percent)
county_urban_rural = over_tables(deaths.county_urban_rural)
overdose_trend = over_tables(deaths.overdose_trend)
overdose_metrics = over_tables(deaths.overdose_metrics)


# Data checks
state_zip_count = over_tables(quality.state_zip_count)
state_counties = over_tables(quality.state_counties)
county_zip_counts = over_tables(quality.county_zip_counts)
claim_reconciliation = over_tables(quality.claim_reconciliation)
claim_reconciliation_by_specialty = over_tables(quality.claim_reconciliation_by_specialty)
unmatched_providers = over_tables(quality.unmatched_providers)
region_name_match = over_tables(quality.region_name_match)


# Providers and specialties
drug_name_flags = over_tables(providers.drug_name_flags)
prescriber_claim_split = over_tables(providers.prescriber_claim_split)
specialty_profile = over_tables(providers.specialty_profile)
specialty_claim_share = over_tables(providers.specialty_claim_share)
prescriber_opioid_outliers = over_tables(providers.prescriber_opioid_outliers)
top_prescribers = over_tables(providers.top_prescribers)


# Prescribing and deaths association
county_association_table = over_tables(association.county_association_table)
describe_association = over_tables(association.describe_association)
corr_association = over_tables(association.corr_association)
corr_by_county_type = over_tables(association.corr_by_county_type)
ols_by_county_type = over_tables(association.ols_by_county_type)
scatter_points = over_tables(association.scatter_points)
generic_death_association = over_tables(association.generic_death_association)


# Regions
region_rates = over_tables(regions.region_rates)


def specialty_density(spark: SparkSession, path: str) -> DataFrame:
    return providers.specialty_density(providers.provider_county_rows(_t(spark, path)))


def provider_density(spark: SparkSession, path: str) -> DataFrame:
    return providers.provider_density(providers.provider_county_rows(_t(spark, path)))


def merge_coverage(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return quality.merge_coverage(
        deaths.county_death_rate_typed(t), prescribing.county_opioid_rate(t, ordered=False), "fipscounty"
    )


def null_profile(spark: SparkSession, path: str) -> DataFrame:
    return _null_profile(_t(spark, path).county_shapes)


def describe_prescription(spark: SparkSession, path: str) -> DataFrame:
    return describe_numeric(_t(spark, path).prescription, PRESCRIPTION_MEASURES)


def describe_prescription_approx(spark: SparkSession, path: str) -> DataFrame:
    return describe_approx(_t(spark, path).prescription, PRESCRIPTION_MEASURES)


# Jobs that write
def unmatched_prescriptions(spark: SparkSession, path: str) -> DataFrame:
    """Write the quarantined prescription rows to their own table and return it."""
    out = fresh_output_dir(spark, "unmatched_prescriptions")
    replace_table(spark, quality.unmatched_prescriptions(_t(spark, path)), out)
    return read_versioned_table(spark, out)


def provider_county_load(spark: SparkSession, path: str) -> DataFrame:
    return loads.load_provider_county(spark, _t(spark, path), fresh_output_dir(spark, "provider_county"))


def opioid_scrips_load(spark: SparkSession, path: str) -> DataFrame:
    return loads.load_opioid_scrips(spark, _t(spark, path), fresh_output_dir(spark, "opioid_scrips"))


def provider_county_overwrite(spark: SparkSession, path: str) -> DataFrame:
    return loads.replace_provider_county(spark, _t(spark, path), fresh_output_dir(spark, "provider_county"))


provider_serial_ids = over_tables(loads.provider_serial_ids)


# Maps
def reproject_wgs84(spark: SparkSession, path: str) -> DataFrame:
    return maps.reproject_wgs84(_t(spark, path).county_shapes)


def county_centroids(spark: SparkSession, path: str) -> DataFrame:
    return maps.county_centroids(_t(spark, path).county_shapes)


def map_center(spark: SparkSession, path: str) -> DataFrame:
    return maps.map_center(_t(spark, path).county_shapes)


overdose_geo_panel = over_tables(maps.overdose_geo_panel)


def metric_slices(spark: SparkSession, path: str) -> DataFrame:
    return maps.metric_slices(maps.overdose_geo_panel(_t(spark, path)))


def metric_ranges(spark: SparkSession, path: str) -> DataFrame:
    return maps.metric_ranges(maps.metric_slices(maps.overdose_geo_panel(_t(spark, path))))


def choropleth_style(spark: SparkSession, path: str) -> DataFrame:
    return maps.choropleth_style(maps.metric_slices(maps.overdose_geo_panel(_t(spark, path))))


def geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """Write the county features into year folders and return the written lines (value, year)."""
    out = fresh_output_dir(spark, "geojson")
    write_geojson_features(maps.geojson_features(maps.overdose_geo_panel(_t(spark, path))), out)
    return spark.read.text(out)


def overdose_csv_roundtrip(spark: SparkSession, path: str) -> DataFrame:
    """Export the overdose metrics as an indexed CSV and read them back with the declared schema."""
    out = fresh_output_dir(spark, "overdose_csv")
    write_indexed_csv(deaths.overdose_metrics(_t(spark, path)), out, ["fipscounty", "year"])
    return read_indexed_csv(spark, out, deaths.OVERDOSE_METRICS_SCHEMA)


# Streams
def county_opioid_rate_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the prescription rows landed under ``path`` into a kept-current county rate table."""
    out = fresh_output_dir(spark, "county_rate_stream")
    t = _t(spark, path)
    rows = county_rates.prescription_stream(spark, f"{path}/prescription.parquet*")
    county_rates.start_county_rate_stream(t, rows, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return read_versioned_table(spark, f"{out}/table")


def overdose_reports_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the death reports landed under ``path`` into a kept-current table of counts."""
    out = fresh_output_dir(spark, "overdose_stream")
    reports = overdose.report_stream(spark, f"{path}/overdose_deaths.parquet*")
    overdose.start_current_reports_stream(spark, reports, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return read_versioned_table(spark, f"{out}/table")


county_opioid_rate_single = over_tables(prescribing.county_opioid_rate_single)
county_opioid_rate_overall = over_tables(prescribing.county_opioid_rate_overall)
county_opioid_rate_all_states = over_tables(prescribing.county_opioid_rate_all_states)
county_rate_by_year = over_tables(yearly.county_rate_by_year)
yearly_association = over_tables(yearly.yearly_association)
county_opioid_cost = over_tables(prescribing.county_opioid_cost)
county_long_acting_share = over_tables(prescribing.county_long_acting_share)


def yearly_claims_load(spark: SparkSession, path: str) -> DataFrame:
    """Load the yearly delivery into new tables, and return the accepted rows."""
    out = fresh_output_dir(spark, "yearly_claims")
    deliveries.load_yearly_claims(_t(spark, path), out)
    return deliveries.accepted_claims(spark, out)


county_change_drivers = over_tables(comparison.county_change_drivers)
specialty_adjusted_prescribing = over_tables(comparison.specialty_adjusted_prescribing)
county_profile = over_tables(comparison.county_profile)
overdose_hot_spots = over_tables(hot_spots.overdose_hot_spots)
death_rate_panel_fit = over_tables(yearly.death_rate_panel_fit)


def overdose_map_page(spark: SparkSession, path: str) -> DataFrame:
    """Write the map of total overdose deaths in 2015 as a web page, and return its layer."""
    layer = materialize(map_page.map_layer(_t(spark, path)))
    map_page.write_map_page(spark, layer, f"{fresh_output_dir(spark, 'map')}/map.html")
    return layer.select(*map_page.LAYER)


# Neighbours, small counts and suppressed ones
county_neighbours = over_tables(neighbours.county_neighbours)
death_rate_clustering = over_tables(neighbours.death_rate_clustering)
smoothed_death_rates = over_tables(small_counts.smoothed_death_rates)
county_rate_intervals = over_tables(small_counts.county_rate_intervals)
county_opioid_patients = over_tables(patients.county_opioid_patients)

# Drugs
opioid_type_death_test = over_tables(drug_effects.opioid_type_death_test)
unknown_drug_names = over_tables(drug_spelling.unknown_drug_names)
