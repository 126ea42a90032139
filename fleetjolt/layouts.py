"""Schemas of all tables that the library reads or maintains."""

import re

TableSchema = dict[str, str]
"""Ordered mapping of column names to Spark SQL types."""


def _parse_schema(columns: str) -> TableSchema:
    return dict(column.split() for column in re.split(r",\s+", columns.strip()))


def to_ddl(schema: TableSchema) -> str:
    """Format the schema as a DDL string for Spark's readers and parsers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def columns_between(schema: TableSchema, first: str, last: str) -> tuple[str, ...]:
    """Return the column names from ``first`` to ``last``, inclusive."""
    names = tuple(schema)
    return names[names.index(first) : names.index(last) + 1]


TELEMETRY = _parse_schema("""
    seq bigint, vin string, vid string, warning_id string, crash_date int, ts bigint,
    impctevntsts int, impctevntsts_ts bigint,
    soft_version string, vehicle_model string, driving_mode string, position string,
    totodoacrt double, driving_duration double, ambtraw double, expipvswitch int, appauthstatus int,
    vehspd double, lonaccr double, lataccr double,
    accrsnsrazre double, accrsnsrazfrntle double, accrsnsrazfrntri double,
    brkpedlperct double, vcuaccrpedlrat double,
    pinionsteeragl double, pinionsteeraglspd double, steerwhltq double, mstcylpcmp double,
    vcuactgearlvr int, drvrbucsts int, drvrocupcysts int,
    noasysstsfrmadd int, adsaccstsfrmadd int, drvpltsysstsfrmadd int,
    adsaebstsfrmadd int, adsfcwstsfrmadd int,
    frntletyrepval double, frntrityrepval double, reletyrepval double, rerityrepval double,
    drvrwinperctposn double, passwinperctposn double, relewinperctposn double, reriwinperctposn double,
    doordrvrsts int, doorpasssts int, doorlerests int, doorrirests int,
    stsofindcr int, vcuhvst int, hvbattinsulrn double, frntmotmodsts int, remotmodsts int,
    dtc_code string
""")
SIGNALS = columns_between(TELEMETRY, "soft_version", "remotmodsts")

VEHICLE_DAY_KEY = ["vin", "crash_date"]
"""Incident key: a vehicle has at most one incident per local day."""

CRASH_KEY = ("upper(vin)", "crash_date")
"""``VEHICLE_DAY_KEY`` with case-insensitive VIN matching."""

FRAME_KEY = [*VEHICLE_DAY_KEY, "ts"]

REQUESTS = _parse_schema("""
    request_id bigint, vin string, crash_date int, dev_pre_pro int, requested_at timestamp_ntz
""")

ALARMS = _parse_schema(
    "warning_id string, vin string, vid string, alarm_ts bigint, location string"
)

ALARM_WINDOWS = _parse_schema("""
    warning_id string, vin string, alarm_ts bigint, seq bigint, crash_date int, dt bigint,
    impctevntsts int, vehspd double, lonaccr double, lataccr double
""")

REPORTS = _parse_schema("""
    id bigint, crash_date int, vin string, vid string, warningid string, reportid string, ts bigint,
    impctevntsts int,
    basic_totodoacrt decimal(18,4), basic_vehicle_model string, basic_drive_mode string,
    basic_driving_style string, basic_driving_duration decimal(18,4), basic_crash_time string,
    basic_crash_location string, basic_crash_lonaccr decimal(18,4), basic_crash_lataccr decimal(18,4),
    basic_crash_accrsnsrazre decimal(18,4), basic_crash_accrsnsrazfrntle decimal(18,4),
    basic_crash_accrsnsrazfrntri decimal(18,4),
    env_weather string, env_ambrawt string, env_wet string, env_wind_speed string, env_visibility string,
    prev_max_speed decimal(18,4), prev_max_lonaccr decimal(18,4), prev_min_lonaccr decimal(18,4),
    prev_max_lataccr decimal(18,4), prev_min_lataccr decimal(18,4), prev_vehspd decimal(18,4),
    prev_brkpedlperct decimal(18,4), prev_vcuaccrpedlrat decimal(18,4), prev_pinionsteeragl decimal(18,4),
    prev_pinionsteeraglspd decimal(18,4), prev_lonaccr decimal(18,4), prev_lataccr decimal(18,4),
    prev_dtc_list string, prev_failure_tire_list string,
    prev_system_ok_brake int, prev_system_ok_steer int, prev_system_ok_power int, prev_system_ok_tire int,
    post_win_open_perct_driver decimal(18,4), post_win_open_perct_pass decimal(18,4),
    post_win_open_perct_rearleft decimal(18,4), post_win_open_perct_rearright decimal(18,4),
    post_on_stsofindcr int, post_frntmotmodsts int, post_remotmodsts int, post_hvbattinsulrn decimal(18,4),
    post_vcuhvst int, post_system_ok_tire int, post_dtc_list string, post_failure_tire_list string,
    post_impact_doa int,
    user_list string, card_title string, business_type int, level string,
    create_time timestamp_ntz, update_time timestamp_ntz,
    basic_swrt string, prev_vehicle_status string,
    prev_brkpedlperct_crash decimal(18,4), prev_vcuaccrpedlrat_crash decimal(18,4), post_summary string,
    post_win_open_perct_driver_ok int, post_win_open_perct_pass_ok int,
    post_win_open_perct_rearleft_ok int, post_win_open_perct_rearright_ok int,
    prev_dtc_discription_brake string, prev_dtc_discription_steer string, prev_dtc_discription_power string,
    post_hvbattinsulrn_ok int,
    basic_expipv_switch_status int, basic_appauth_status int, basic_ecall_status int,
    prev_fcw_status int, prev_aeb_status int,
    figure_noa_start bigint, figure_noa_end bigint, figure_acc_start bigint, figure_acc_end bigint,
    figure_lcc_start bigint, figure_lcc_end bigint, figure_aeb_start bigint, figure_aeb_end bigint
""")

REPORT_KEY = ("upper(vin)", "crash_date", "reportid", "ts")
"""Natural key of a report. Earlier runs may have left rows with duplicate keys."""

LEGACY_REPORTS = {
    **{name: REPORTS[name] for name in columns_between(REPORTS, "id", "update_time")},
    "post_frntmotmodsts": "string",
    "post_remotmodsts": "string",
}

CATEGORIES = _parse_schema("""
    id bigint, business_type int, description string, level string, signal_list string,
    db_source string, db_result string
""")

CONFIG_LINES = _parse_schema("line_id bigint, list_name string, line_text string")

FAULT_MAPPING = _parse_schema("""
    id bigint, configuration_level string, ecu string, address string, dtc_number string,
    code_categories string, dtc_description string, dtc_description_ch string,
    dtc_detail_description_ch string, dtc_detail_description string, dtc_root_cause string, dtc_level string,
    light_name string, light_signal_name string, light_signal_value string,
    classical_signal_name string, classical_signal_value string, classical_content string,
    national_level string, enterprise_level string
""")

FAULT_DICTIONARY = _parse_schema("""
    id bigint, configuration_level string, ecu string, address string, dtc_number string, event_code string,
    code_categories string, dtc_description string, dtc_description_ch string,
    dtc_detail_description_ch string, dtc_detail_description string, dtc_root_cause string, dtc_level string,
    failure_scenario string, signal string, intelligent_analysis string, battery_model string,
    vehicle_mode string, light_name string, light_signal_name string, light_signal_value string,
    img_url string, light_id string, img_name string,
    classical_signal_name string, classical_signal_value string, classical_content string,
    national_level string, enterprise_level string,
    create_by string, create_time timestamp_ntz, update_by string, update_time timestamp_ntz, del_flag int
""")

CSV_RECORDS = _parse_schema(
    "record_id bigint, file_name string, record_no int, csv_text string"
)

FAULT_RESPONSES = _parse_schema("""
    response_id bigint, fetched_at timestamp_ntz, configuration_level string, dtc_numbers array<string>,
    http_status int, body string
""")

WEATHER_RESPONSES = _parse_schema(
    "fetch_id bigint, city string, fetched_at timestamp_ntz, body string"
)

ORDER_LINES = _parse_schema("l_orderkey bigint, l_partkey bigint, l_quantity double")
ORDERS = _parse_schema("o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz")
PRODUCTS = _parse_schema("p_partkey bigint, p_name string, p_retailprice double")

EMBEDDINGS = _parse_schema("vec_id bigint, embedding array<double>, label int")
