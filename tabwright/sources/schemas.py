"""Schemas for the source tables of the five built-in domains, the raw CSV lines and the saved-model tables."""

from tabwright.sources.tables import Table


def _build_column_types(
    names: str, default_type: str, **columns_by_type: tuple[str, ...]
) -> dict[str, str]:
    overrides = {
        name: data_type
        for data_type, columns in columns_by_type.items()
        for name in columns
    }
    return {name: overrides.get(name, default_type) for name in names.split()}


COMPONENTS = tuple(f"v{i}" for i in range(1, 29))
PAYMENT_NUMERIC_COLUMNS = ("time_s", *COMPONENTS, "amount")
CARD_TXNS = Table(
    "card_txns",
    {
        "txn_id": "bigint",
        "merchant_id": "bigint",
        **dict.fromkeys(PAYMENT_NUMERIC_COLUMNS, "double"),
        "is_fraud": "int",
    },
)

LATE_COUNTERS = ("late_30_59", "late_60_89", "late_90")
LOANS = Table(
    "loans",
    _build_column_types(
        """loan_id serious_dlq utilization age late_30_59 debt_ratio monthly_income open_lines late_90
        real_estate_loans late_60_89 dependents""",
        "bigint",
        int=("serious_dlq",),
        double=("utilization", "debt_ratio", "monthly_income", "dependents"),
    ),
)

NUMERIC_MEASUREMENTS = (
    "age",
    "bp",
    "sg",
    "al",
    "su",
    "bgr",
    "bu",
    "sc",
    "sod",
    "pot",
    "hemo",
)
TEXT_MEASUREMENTS = ("pcv", "wc", "rc")
MEASUREMENTS = NUMERIC_MEASUREMENTS + TEXT_MEASUREMENTS
FINDINGS = ("rbc", "pc", "pcc", "ba", "htn", "dm", "cad", "appet", "pe", "ane")
PATIENTS = Table(
    "patients",
    _build_column_types(
        """patient_id age bp sg al su rbc pc pcc ba bgr bu sc sod pot hemo pcv wc rc htn dm cad appet pe ane
        classification""",
        "string",
        bigint=("patient_id",),
        double=NUMERIC_MEASUREMENTS,
    ),
)

_HOUSE_TYPES = _build_column_types(
    """ms_sub_class ms_zoning lot_frontage lot_area street alley lot_shape land_contour utilities lot_config land_slope
    neighborhood condition1 condition2 bldg_type house_style overall_qual overall_cond year_built year_remod_add
    roof_style roof_matl exterior1st exterior2nd mas_vnr_type mas_vnr_area exter_qual exter_cond foundation bsmt_qual
    bsmt_cond bsmt_exposure bsmt_fin_type1 bsmt_fin_sf1 bsmt_fin_type2 bsmt_fin_sf2 bsmt_unf_sf total_bsmt_sf heating
    heating_qc central_air electrical first_flr_sf second_flr_sf low_qual_fin_sf gr_liv_area bsmt_full_bath
    bsmt_half_bath full_bath half_bath bedroom kitchen kitchen_qual tot_rms_abv_grd functional fireplaces fireplace_qu
    garage_type garage_yr_blt garage_finish garage_cars garage_area garage_qual garage_cond paved_drive wood_deck_sf
    open_porch_sf enclosed_porch three_ssn_porch screen_porch pool_area pool_qc fence misc_feature misc_val mo_sold
    yr_sold sale_type sale_condition""",
    "string",
    double=("lot_frontage", "mas_vnr_area", "garage_yr_blt"),
    bigint=tuple(
        """ms_sub_class lot_area overall_qual overall_cond year_built year_remod_add bsmt_fin_sf1 bsmt_fin_sf2
        bsmt_unf_sf total_bsmt_sf first_flr_sf second_flr_sf low_qual_fin_sf gr_liv_area bsmt_full_bath bsmt_half_bath
        full_bath half_bath bedroom kitchen tot_rms_abv_grd fireplaces garage_cars garage_area wood_deck_sf
        open_porch_sf enclosed_porch three_ssn_porch screen_porch pool_area misc_val mo_sold yr_sold""".split()
    ),
)
PREDICTORS = tuple(_HOUSE_TYPES)
TEXT_PREDICTORS = tuple(name for name in PREDICTORS if _HOUSE_TYPES[name] == "string")
NUMERIC_PREDICTORS = tuple(
    name for name in PREDICTORS if _HOUSE_TYPES[name] != "string"
)
HOMES = Table("homes", {"home_id": "bigint", **_HOUSE_TYPES, "sale_price": "bigint"})
LISTINGS = Table(
    "listings",
    {
        "listing_id": "bigint",
        "property_id": "bigint",
        "listed_at": "timestamp_ntz",
        **_HOUSE_TYPES,
    },
)

SERVICES = tuple(
    "multiple_lines online_security online_backup device_protection tech_support streaming_tv streaming_movies".split()
)
SUBSCRIBER_NUMERIC_COLUMNS = ("tenure", "monthly_charges", "total_charges")
SUBSCRIBERS = Table(
    "subscribers",
    _build_column_types(
        """subscriber_id customer_code gender senior_citizen partner dependents tenure phone_service multiple_lines
        internet_service online_security online_backup device_protection tech_support streaming_tv streaming_movies
        contract paperless_billing payment_method monthly_charges total_charges churn""",
        "string",
        bigint=("subscriber_id", "tenure"),
        int=("senior_citizen",),
        double=("monthly_charges",),
    ),
)
CATEGORIES = tuple(
    SUBSCRIBERS.without(
        "subscriber_id", "customer_code", *SUBSCRIBER_NUMERIC_COLUMNS, "churn"
    ).columns
)

CSV_LINES = Table(
    "csv_lines",
    _build_column_types(
        "line_id feed file_name line_no line_text",
        "string",
        bigint=("line_id", "line_no"),
    ),
)
FEEDS = {
    "credit": LOANS,
    "clinical": PATIENTS,
    "churn": SUBSCRIBERS.without("subscriber_id"),
}

FRAUD_TREES = Table(
    "fraud_trees",
    _build_column_types(
        "node_id tree_id node_depth feature threshold left_id right_id null_left leaf_value cover",
        "bigint",
        int=("node_depth",),
        string=("feature",),
        boolean=("null_left",),
        double=("threshold", "leaf_value", "cover"),
    ),
)
LINEAR_MODELS = Table(
    "linear_models",
    _build_column_types(
        "term_id model_name task feature fill_value lowest highest weight",
        "double",
        bigint=("term_id",),
        string=("model_name", "task", "feature"),
    ),
)
