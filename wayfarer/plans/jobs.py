"""Read-only jobs: each takes a session and the lake folder and returns a lazy DataFrame.

These are the reports, dimensions and cleaning views a data team queries. Jobs
that write (staging, model loads, catalogs, refreshes) live in ``pipeline``
and ``catalog``; streaming jobs in ``wayfarer.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import analytics, approx, cleaning, dictionary, labels, learning, matching, model, presence, quality, relational, summaries, timeseries, travellers
from wayfarer.plans.lake import Lake
from wayfarer.schemas import RAW_TABLES
from wayfarer.sources import arrivals as arrivals_source
from wayfarer.sources.tables import table_path


# --- code lists ---------------------------------------------------------------------------

def parse_country_labels(spark: SparkSession, root: str) -> DataFrame:
    """Country code list as ``line_no, country_code, country_name``."""
    return Lake(spark, root).countries


def parse_state_labels(spark: SparkSession, root: str) -> DataFrame:
    """State code list as ``line_no, state_id, state_name`` (its first line is data)."""
    return Lake(spark, root).states


def parse_port_labels(spark: SparkSession, root: str) -> DataFrame:
    """Port code list as ``line_no, airport_code, city, state_code``."""
    return Lake(spark, root).ports


def parse_enum_labels(spark: SparkSession, root: str) -> DataFrame:
    """Transport-mode and visa-category lists as ``list_name, line_no, code, label``."""
    return Lake(spark, root).enums


def reject_malformed_labels(spark: SparkSession, root: str) -> DataFrame:
    """Code-list lines with no '=' separator."""
    return labels.reject_malformed_labels(Lake(spark, root).code_lines)


def classify_codes(spark: SparkSession, root: str) -> DataFrame:
    """Country and port codes tagged valid, invalid, collapsed or unassigned."""
    return labels.classify_codes(Lake(spark, root).code_lines)


# --- cleaning ----------------------------------------------------------------------------

def semi_join_valid_ports(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records at listed ports, all columns unchanged."""
    return Lake(spark, root).staged


def drop_missing_port_codes(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records carrying a port code."""
    return cleaning.drop_missing_port_codes(Lake(spark, root).arrivals)


def arrivals_missing_port(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records without a port of entry."""
    return cleaning.arrivals_missing_port(Lake(spark, root).arrivals)


def unlisted_port_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port code missing from the port list."""
    lake = Lake(spark, root)
    return cleaning.unlisted_port_arrivals(lake.arrivals, lake.ports)


def us_temperature_readings(spark: SparkSession, root: str) -> DataFrame:
    """Home-country temperature readings."""
    return cleaning.us_temperature_readings(Lake(spark, root).temperatures)


def bucket_unknown_states(spark: SparkSession, root: str) -> DataFrame:
    """Staged arrivals with their destination state mapped to a listed code or '99'."""
    lake = Lake(spark, root)
    return cleaning.bucket_unknown_states(lake.staged, lake.states)


def fill_unreported_mode(spark: SparkSession, root: str) -> DataFrame:
    """Staged arrivals with a missing transport mode set to 9."""
    return cleaning.fill_unreported_mode(Lake(spark, root).staged)


def typed_demographics(spark: SparkSession, root: str) -> DataFrame:
    """City demographics with numeric measures typed."""
    return cleaning.typed_demographics(Lake(spark, root).demographics)


def decode_arrival_dates(spark: SparkSession, root: str) -> DataFrame:
    """Staged arrivals' coded dates as text day numbers and real dates."""
    return cleaning.decode_arrival_dates(Lake(spark, root).staged)


def repeated_arrival_records(spark: SparkSession, root: str) -> DataFrame:
    """Record ids delivered more than once."""
    return cleaning.repeated_arrival_records(Lake(spark, root).arrivals)


def late_arrival_records(spark: SparkSession, root: str) -> DataFrame:
    """Records filed late or sitting in another month's file."""
    return cleaning.late_arrival_records(Lake(spark, root).arrivals)


def read_arrivals_checked(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records by their 28 declared columns; fails when one is missing."""
    return arrivals_source.read_arrivals_checked(spark, table_path(root, "arrivals"))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first five arrival records in a stable order."""
    return cleaning.preview_rows(Lake(spark, root).arrivals)


# --- model --------------------------------------------------------------------------------

def fact_immigrations(spark: SparkSession, root: str) -> DataFrame:
    """The immigrations fact with its thirteen loaded columns."""
    return Lake(spark, root).fact


def fact_immigrations_all_columns(spark: SparkSession, root: str) -> DataFrame:
    """The immigrations fact with all 23 columns filled."""
    return Lake(spark, root).fact_all


def dim_country(spark: SparkSession, root: str) -> DataFrame:
    """The country dimension."""
    return model.dim_country(Lake(spark, root).countries)


def dim_transportation_mode(spark: SparkSession, root: str) -> DataFrame:
    """The transport-mode dimension."""
    return model.dim_transportation_mode(Lake(spark, root).enums)


def dim_visa_status(spark: SparkSession, root: str) -> DataFrame:
    """The visa-category dimension."""
    return model.dim_visa_status(Lake(spark, root).enums)


def dim_airport(spark: SparkSession, root: str) -> DataFrame:
    """The airport dimension."""
    return Lake(spark, root).airport_dim


def dim_state(spark: SparkSession, root: str) -> DataFrame:
    """The state dimension at demographics-row grain."""
    lake = Lake(spark, root)
    return model.dim_state(lake.demographics, lake.temperatures)


def dim_state_by_state(spark: SparkSession, root: str) -> DataFrame:
    """The state dimension at one row per state code."""
    lake = Lake(spark, root)
    return model.dim_state_by_state(lake.demographics, lake.temperatures)


def avg_temperature_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly temperature per region over all dates."""
    return model.avg_temperature_by_state(Lake(spark, root).temperatures)


# --- analytics ----------------------------------------------------------------------------

def most_visited_city(spark: SparkSession, root: str) -> DataFrame:
    """The most visited port city in each month, ties kept."""
    lake = Lake(spark, root)
    return analytics.most_visited_city(lake.fact, lake.ports)


def top_ports_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest ports of each month, ties at the boundary kept."""
    return analytics.top_ports_per_month(Lake(spark, root).fact)


def monthly_arrivals_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port and file month."""
    return analytics.monthly_arrivals_by_port(Lake(spark, root).fact)


def arrivals_by_destination_state(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per destination state, unknown states bucketed as '99'."""
    lake = Lake(spark, root)
    return analytics.arrivals_by_destination_state(lake.fact, lake.states)


def arrivals_by_mode_month(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per transport mode and file month."""
    lake = Lake(spark, root)
    return analytics.arrivals_by_mode_month(lake.fact, lake.mode_labels)


def arrivals_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per citizenship country with its name."""
    lake = Lake(spark, root)
    return analytics.arrivals_by_origin(lake.fact, lake.countries)


def origin_visa_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per citizenship country and visa category."""
    lake = Lake(spark, root)
    return analytics.origin_visa_crosstab(lake.fact, lake.countries)


def origin_visa_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each visa category within each citizenship country."""
    return analytics.origin_visa_share(Lake(spark, root).fact)


def origin_visa_association(spark: SparkSession, root: str) -> DataFrame:
    """Cramer's V between citizenship and visa category."""
    return analytics.origin_visa_association(Lake(spark, root).fact)


def citizenship_residence_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Travellers residing outside their country of citizenship, per pair."""
    return analytics.citizenship_residence_pairs(Lake(spark, root).fact)


def age_profile_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per citizenship country and age band."""
    return analytics.age_profile_by_origin(Lake(spark, root).fact)


def gender_mix_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per visa category and gender."""
    return analytics.gender_mix_by_visa(Lake(spark, root).fact_all)


def airline_arrivals_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Air arrivals per port and airline."""
    return analytics.airline_arrivals_by_port(Lake(spark, root).fact_all)


def visa_class_mix_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Mix of visa classes per port."""
    return analytics.visa_class_mix_by_port(Lake(spark, root).fact_all)


def stay_length_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """Length of stay per visa class."""
    return analytics.stay_length_by_visa(Lake(spark, root).fact_all)


def overstays_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Share of travellers per citizenship country who left after their admitted-until date."""
    return analytics.overstays_by_origin(Lake(spark, root).staged)


def overstays_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Share of travellers per port and file month who left after their admitted-until date."""
    return analytics.overstays_by_port(Lake(spark, root).staged)


def sql_over_views(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records at listed ports, by a SQL statement over two named tables."""
    lake = Lake(spark, root)
    statement = "SELECT * FROM raw_immigrations WHERE i94port IN (SELECT airport_code FROM staging_ports)"
    return relational.sql_over_views(spark, statement, raw_immigrations=lake.arrivals, staging_ports=lake.ports)


def concat_fields(spark: SparkSession, root: str) -> DataFrame:
    """The country, state and port lists as comma-delimited records."""
    lake = Lake(spark, root)
    return labels.delimited_records({
        "countries": (lake.countries, ["country_code", "country_name"]),
        "states": (lake.states, ["state_id", "state_name"]),
        "ports": (lake.ports, ["airport_code", "city", "state_code"]),
    })


def missing_departures_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of arrivals without a recorded departure per file month."""
    return analytics.missing_departures_by_month(Lake(spark, root).fact)


def filing_delay_by_port(spark: SparkSession, root: str) -> DataFrame:
    """How long records took to reach the files, per port."""
    return analytics.filing_delay_by_port(Lake(spark, root).staged)


def invalid_code_usage(spark: SparkSession, root: str) -> DataFrame:
    """Fact arrivals per code field and code status."""
    lake = Lake(spark, root)
    return analytics.invalid_code_usage(lake.fact, labels.classify_codes(lake.code_lines))


def port_city_demographics(spark: SparkSession, root: str) -> DataFrame:
    """City demographics attached to each port."""
    lake = Lake(spark, root)
    return analytics.port_city_demographics(lake.ports, lake.demographics)


def port_visitors_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port city relative to its population."""
    lake = Lake(spark, root)
    return analytics.port_visitors_per_capita(lake.fact, analytics.port_city_demographics(lake.ports, lake.demographics))


def origin_country_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per citizenship country beside its mean land temperature."""
    lake = Lake(spark, root)
    return analytics.origin_country_temperature(analytics.arrivals_by_origin(lake.fact, lake.countries), lake.temperatures)


def state_visitors_vs_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per destination state beside its mean temperature."""
    lake = Lake(spark, root)
    state_ids = cleaning.bucket_unknown_states(lake.fact, lake.states)
    return analytics.state_visitors_vs_temperature(state_ids, model.dim_state_by_state(lake.demographics, lake.temperatures))


def star_join_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Every fact arrival decoded through all dimensions."""
    lake = Lake(spark, root)
    return analytics.star_join_arrivals(
        lake.fact, lake.ports, lake.airport_dim, lake.countries, lake.states, lake.mode_labels, lake.visa_labels
    )


def visitors_present_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Visitors in each destination state on each day of the year."""
    lake = Lake(spark, root)
    return presence.visitors_present_by_state(lake.fact, lake.states)


def traveller_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Origins, ports, airlines and visa categories that occur together, and how each follows from the others."""
    return summaries.traveller_patterns(Lake(spark, root).fact_all)


def temperature_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    """The temperature to expect at each arrival's destination at that time of year."""
    lake = Lake(spark, root)
    return matching.temperature_on_arrival(lake.fact, lake.states, lake.temperatures)


def port_airport_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether each port's code is that of an airport in its city."""
    lake = Lake(spark, root)
    return matching.port_airport_agreement(lake.ports, lake.airports)


def traveller_visits(spark: SparkSession, root: str) -> DataFrame:
    """Each identified traveller's visits in order."""
    lake = Lake(spark, root)
    return travellers.traveller_visits(lake.arrivals, lake.admissions)


def visitor_return_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many first-time visitors of each month come back, and when."""
    return travellers.visitor_return_cohorts(traveller_visits(spark, root))


# --- approximate, sampled, time series and learned --------------------------------------


def approx_distinct_travellers_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct admission numbers per port."""
    return approx.approx_distinct_travellers_by_port(Lake(spark, root).fact_all)


def approx_age_quantiles_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Estimated age quartiles per citizenship country."""
    return approx.approx_age_quantiles_by_origin(Lake(spark, root).fact)


def approx_stay_quantiles_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """Estimated stay-length percentiles per visa class."""
    return approx.approx_stay_quantiles_by_visa(Lake(spark, root).fact_all)


def approx_heavy_hitter_ports(spark: SparkSession, root: str) -> DataFrame:
    """Ports taking at least one percent of arrivals."""
    return approx.approx_heavy_hitter_ports(Lake(spark, root).fact)


SAMPLE_SEED = 2016


def stratified_arrival_sample(spark: SparkSession, root: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """A one-percent sample of fact arrivals within each file month."""
    lake = Lake(spark, root)
    return approx.stratified_arrival_sample(lake.arrivals, lake.ports, seed)


def daily_arrivals_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port and arrival day."""
    return timeseries.daily_arrivals_by_port(Lake(spark, root).fact)


def rolling_7day_port_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day moving arrival totals per port."""
    return timeseries.rolling_7day_port_arrivals(timeseries.daily_arrivals_by_port(Lake(spark, root).fact))


def arrival_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a port received unusually many arrivals."""
    return timeseries.arrival_volume_anomalies(timeseries.daily_arrivals_by_port(Lake(spark, root).fact))


def origin_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly arrivals per citizenship country with the change from the month before."""
    return timeseries.origin_month_over_month(Lake(spark, root).fact)


def temperature_monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per home-country state and calendar month."""
    return timeseries.temperature_monthly_climatology(cleaning.us_temperature_readings(Lake(spark, root).temperatures))


def temperature_trend_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Warming trend per home-country state in degrees per decade."""
    return timeseries.temperature_trend_by_state(cleaning.us_temperature_readings(Lake(spark, root).temperatures))


def forecast_monthly_port_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Next month's arrivals per port."""
    return timeseries.forecast_monthly_port_arrivals(Lake(spark, root).fact)


def iterative_state_temperature_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly state temperatures with gaps filled by smoothing until values settle."""
    readings = cleaning.us_temperature_readings(Lake(spark, root).temperatures)
    return timeseries.iterative_state_temperature_imputation(spark, readings)


def predict_visa_category(spark: SparkSession, root: str) -> DataFrame:
    """Predicted visa category of held-out arrivals."""
    return learning.predict_visa_category(Lake(spark, root).fact_all)


def predict_stay_length(spark: SparkSession, root: str) -> DataFrame:
    """Predicted stay length of held-out arrivals."""
    return learning.predict_stay_length(Lake(spark, root).fact_all)


def cluster_origins_by_visa_mix(spark: SparkSession, root: str) -> DataFrame:
    """Citizenship countries grouped by their visa-category mix."""
    lake = Lake(spark, root)
    return learning.cluster_origins_by_visa_mix(analytics.origin_visa_crosstab(lake.fact, lake.countries))


# --- quality -------------------------------------------------------------------------------

def _model_tables(lake: Lake) -> dict[str, DataFrame]:
    return {
        "immigrations": lake.fact,
        "airport": lake.airport_dim,
        "transportation_mode": model.dim_transportation_mode(lake.enums),
        "country": model.dim_country(lake.countries),
        "state": model.dim_state(lake.demographics, lake.temperatures),
        "visa_status": model.dim_visa_status(lake.enums),
    }


def _raw_tables(lake: Lake) -> dict[str, DataFrame]:
    return {name: lake.table(name) for name in RAW_TABLES}


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Whether the airport and immigrations tables hold rows."""
    lake = Lake(spark, root)
    return quality.check_not_empty({"airport": lake.airport_dim, "immigrations": lake.fact})


def check_no_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Whether airport names and arrival ports are ever missing."""
    lake = Lake(spark, root)
    return quality.check_no_nulls([("airport", lake.airport_dim, "airport_name"), ("immigrations", lake.fact, "i94port")])


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the declared keys of the model tables."""
    return quality.check_primary_key(_model_tables(Lake(spark, root)))


def check_column_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Values breaking a declared width or not-null rule of the model tables."""
    return quality.check_column_constraints(_model_tables(Lake(spark, root)))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact arrivals whose codes have no row in the dimension they point to."""
    return dictionary.check_foreign_keys(_model_tables(Lake(spark, root)))


def model_data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the model tables with its meaning, origin and fill."""
    return dictionary.model_data_dictionary(_model_tables(Lake(spark, root)))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every data-quality check over the model tables."""
    return quality.quality_report(_model_tables(Lake(spark, root)))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each raw table."""
    return quality.table_row_counts(_raw_tables(Lake(spark, root)))


def null_counts_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of every raw table."""
    return quality.null_counts_by_column(_raw_tables(Lake(spark, root)))



def arrivals_by_airline_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly air arrivals per airline with its share of the month."""
    return analytics.arrivals_by_airline_month(Lake(spark, root).fact_all)


def origin_port_flows(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per citizenship country and port, with the port's share of the country."""
    return analytics.origin_port_flows(Lake(spark, root).fact)


def overstay_days_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """Overstay rate and days overstayed per visa class."""
    return analytics.overstay_days_by_visa(Lake(spark, root).staged)


def demographics_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per port state, the ports and arrivals backed by city demographics."""
    lake = Lake(spark, root)
    return analytics.demographics_coverage(lake.fact, analytics.port_city_demographics(lake.ports, lake.demographics))


def arrivals_by_entry_flags(spark: SparkSession, root: str) -> DataFrame:
    """Staged records per month and entry/departure/update flag combination, with matched departures."""
    return analytics.arrivals_by_entry_flags(Lake(spark, root).staged)
