"""Schemas, keys, and table and collection names for the three loan record types."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

BORROWER_ID_COL = "sk_id_curr"
LOAN_ID_COL = "sk_id_prev"
TARGET_COL = "target"
LABEL_COL = "label"
LINE_ID_COL = "line_id"
DOC_ID_COL = "doc_id"
COLLECTION_COL = "collection"
EXTRA_FIELDS_COL = "extra_fields"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class RecordType:
    """Schema and metadata for a record type. Column names are uppercase in CSV headers and JSON fields.

    Attributes:
        table: Name of the batch table and its CSV files.
        collection: The ``type`` value in the feed and the name of the stored collection.
        key: Columns that identify a document in the collection.
        unique: Whether the key is also unique in the batch table.
        amount: Monetary column reported in summaries and audits.
        columns: SQL type of each column, in file order.
    """

    table: str
    collection: str
    key: tuple[str, ...]
    unique: bool
    amount: str
    columns: Mapping[str, str]

    @property
    def ids(self) -> list[str]:
        """The borrower and loan ID columns present in this record type."""
        return [name for name in self.columns if name in (BORROWER_ID_COL, LOAN_ID_COL)]


APPLICATION = RecordType(
    table="application_train",
    collection="application",
    key=(BORROWER_ID_COL,),
    unique=True,
    amount="amt_credit",
    columns={
        "sk_id_curr": "bigint",
        "target": "int",
        "name_contract_type": "string",
        "code_gender": "string",
        "flag_own_car": "string",
        "flag_own_realty": "string",
        "cnt_children": "int",
        "amt_income_total": "double",
        "amt_credit": "double",
        "amt_annuity": "double",
        "amt_goods_price": "double",
        "name_type_suite": "string",
        "name_income_type": "string",
        "name_education_type": "string",
        "name_family_status": "string",
        "name_housing_type": "string",
        "region_population_relative": "double",
        "days_birth": "int",
        "days_employed": "int",
        "days_registration": "int",
        "days_id_publish": "int",
        "own_car_age": "int",
        "flag_mobil": "int",
        "flag_work_phone": "int",
        "flag_email": "int",
        "occupation_type": "string",
        "cnt_fam_members": "int",
        "region_rating_client": "int",
        "weekday_appr_process_start": "string",
        "hour_appr_process_start": "int",
        "reg_city_not_work_city": "int",
        "organization_type": "string",
        "ext_source_1": "double",
        "ext_source_2": "double",
        "ext_source_3": "double",
        "apartments_avg": "double",
        "basementarea_avg": "double",
        "years_build_avg": "double",
        "commonarea_avg": "double",
        "entrances_avg": "double",
        "floorsmax_avg": "double",
        "livingarea_avg": "double",
        "totalarea_mode": "double",
        "wallsmaterial_mode": "string",
        "emergencystate_mode": "string",
        "obs_30_cnt_social_circle": "int",
        "def_30_cnt_social_circle": "int",
        "days_last_phone_change": "int",
        "flag_document_2": "int",
        "flag_document_3": "int",
        "flag_document_4": "int",
        "flag_document_5": "int",
        "flag_document_6": "int",
        "flag_document_7": "int",
        "flag_document_8": "int",
        "flag_document_9": "int",
        "amt_req_credit_bureau_mon": "int",
        "amt_req_credit_bureau_qrt": "int",
        "amt_req_credit_bureau_year": "int",
    },
)

PREVIOUS = RecordType(
    table="previous_application",
    collection="prev_application",
    key=(LOAN_ID_COL,),
    unique=True,
    amount="amt_credit",
    columns={
        "sk_id_prev": "bigint",
        "sk_id_curr": "bigint",
        "name_contract_type": "string",
        "amt_annuity": "double",
        "amt_application": "double",
        "amt_credit": "double",
        "amt_down_payment": "double",
        "amt_goods_price": "double",
        "weekday_appr_process_start": "string",
        "hour_appr_process_start": "int",
        "rate_down_payment": "double",
        "rate_interest_primary": "double",
        "name_cash_loan_purpose": "string",
        "name_contract_status": "string",
        "days_decision": "int",
        "code_reject_reason": "string",
        "name_type_suite": "string",
        "name_goods_category": "string",
        "channel_type": "string",
        "cnt_payment": "bigint",
        "days_first_due": "int",
        "days_last_due": "int",
        "nflag_insured_on_approval": "int",
    },
)

INSTALLMENT = RecordType(
    table="installments_payments",
    collection="installment",
    key=(LOAN_ID_COL, "num_instalment_version", "num_instalment_number"),
    unique=False,
    amount="amt_payment",
    columns={
        "sk_id_prev": "bigint",
        "sk_id_curr": "bigint",
        "num_instalment_version": "int",
        "num_instalment_number": "int",
        "days_instalment": "int",
        "days_entry_payment": "int",
        "amt_instalment": "double",
        "amt_payment": "double",
    },
)

# Child records first: writing in this order ensures an application is never visible before the
# loans and payments that arrived with it.
RECORD_TYPES = (INSTALLMENT, PREVIOUS, APPLICATION)

# Columns shared between record types always have the same SQL type.
COLUMN_TYPES = {
    name: sql_type
    for record_type in RECORD_TYPES
    for name, sql_type in record_type.columns.items()
}


@dataclass(frozen=True)
class LoanTables:
    """Labelled applications with the borrowers' previous applications and payments."""

    applications: DataFrame
    previous: DataFrame
    payments: DataFrame

    # Record types, in the same order as the fields above.
    RECORDS = (APPLICATION, PREVIOUS, INSTALLMENT)

    def by_record(self) -> dict[RecordType, DataFrame]:
        return dict(
            zip(self.RECORDS, (self.applications, self.previous, self.payments))
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {record_type.table: df for record_type, df in self.by_record().items()}
