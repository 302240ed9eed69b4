"""Commands for CSV deliveries, features and models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from loanloom.cli.options import (
    CSV_OPTIONS,
    FEED_OPTIONS,
    OUTPUT_OPTION,
    RESULT_OPTIONS,
    TABLE_OPTIONS,
    Args,
    CommandGroup,
    deliver,
    feed_lines,
    load_tables_from_args,
    name_and_value,
    null_limit,
    option,
)
from loanloom.errors import LoanloomError
from loanloom.jobs import delivery, scoring, training
from loanloom.jobs.feature_table import publish_feature_table
from loanloom.jobs.grid_search import run_grid_search, tune_and_score
from loanloom.models.classifiers import DAILY_MODELS, ModelParams, get_param_type
from loanloom.models.scorer import load_model_params
from loanloom.models.tuning import GRIDS
from loanloom.operators.features import DAILY_NULL_THRESHOLD, EXPERIMENT_NULL_THRESHOLD
from loanloom.operators.splits import N_FOLDS
from loanloom.plans.catalog import get_all_queries
from loanloom.schemas import APPLICATION
from loanloom.sources.csv_delivery import (
    build_delivery_report,
    infer_columns,
    read_delivery,
)
from loanloom.sources.tables import read_csv_table

commands = CommandGroup()

CSV_INPUT_OPTIONS = (
    option("--tables", required=True, help="folder of the three tables as <name>.csv"),
    CSV_OPTIONS,
)
DELIVERY_OPTION = option(
    "--delivery",
    required=True,
    help="folder of <table>.csv or <table>_<number>.csv files",
)
APPLICATIONS_OPTION = option(
    "--applications",
    required=True,
    help="a second application table, in the same format",
)


def _read_applications(spark: SparkSession, args: Args) -> DataFrame:
    if args.table_format == "parquet":
        return spark.read.parquet(args.applications)
    return read_csv_table(spark, args.applications, APPLICATION, dict(args.csv_option))


def _model_settings(spark: SparkSession, args: Args) -> dict[str, ModelParams]:
    """Resolve hyperparameters in increasing order of precedence: daily defaults, saved models, ``--set`` overrides."""
    model_params = dict(DAILY_MODELS)
    for path in args.settings_from:
        model_params |= load_model_params(spark, path)
    for name, value in args.set:
        model_name, _, param_name = name.partition(".")
        if model_name not in args.models:
            raise LoanloomError(
                f"{name} is a setting of none of the models {args.models}"
            )
        try:
            parsed_value = get_param_type(type(model_params[model_name]), param_name)(
                value
            )
        except ValueError as error:
            raise LoanloomError(f"{value!r} is no value for {name}") from error
        model_params[model_name] = replace(
            model_params[model_name], **{param_name: parsed_value}
        )
    return {model_name: model_params[model_name] for model_name in args.models}


@commands.command(DELIVERY_OPTION, *RESULT_OPTIONS)
def check_delivery(spark: SparkSession, args: Args) -> None:
    """Validate each CSV file's header and count its valid and invalid lines."""
    deliver(build_delivery_report(read_delivery(spark, args.delivery)), args)


@commands.command(DELIVERY_OPTION, *RESULT_OPTIONS)
def delivery_schema(spark: SparkSession, args: Args) -> None:
    """Infer the schema of each table in a CSV delivery."""
    deliver(infer_columns(read_delivery(spark, args.delivery)), args)


@commands.command(
    DELIVERY_OPTION,
    OUTPUT_OPTION,
    option("--features", action="store_true", help="also build the feature table"),
)
def load_delivery(spark: SparkSession, args: Args) -> None:
    """Load CSV files into typed tables, quarantining invalid lines."""
    load_fn = delivery.delivery_features if args.features else delivery.load_delivery
    load_fn(read_delivery(spark, args.delivery), args.output)


@commands.command(*TABLE_OPTIONS, OUTPUT_OPTION, null_limit(DAILY_NULL_THRESHOLD))
def features(spark: SparkSession, args: Args) -> None:
    """Build and publish the feature table."""
    publish_feature_table(
        load_tables_from_args(spark, args), args.output, args.null_limit
    )


@commands.command(*CSV_INPUT_OPTIONS, OUTPUT_OPTION, null_limit(DAILY_NULL_THRESHOLD))
def daily_training(spark: SparkSession, args: Args) -> None:
    """Train three models and write their and their votes' test AUC to metrics.json."""
    training.run_daily_training(
        spark, args.tables, args.output, args.null_limit, dict(args.csv_option)
    )


@commands.command(
    *CSV_INPUT_OPTIONS, OUTPUT_OPTION, null_limit(EXPERIMENT_NULL_THRESHOLD)
)
def experiment(spark: SparkSession, args: Args) -> None:
    """Like daily-training, with predictions, importances and coefficients."""
    training.run_experiment(
        spark, args.tables, args.output, args.null_limit, dict(args.csv_option)
    )


@commands.command(
    option(
        "--applications",
        required=True,
        help="CSV file of labelled applications to train on",
    ),
    option(
        "--layout",
        required=True,
        help="labelled CSV file that fixes the columns and the label index",
    ),
    CSV_OPTIONS,
    OUTPUT_OPTION,
)
def tuned_ensemble(spark: SparkSession, args: Args) -> None:
    """Evaluate the tuned models and their voting ensembles on probabilities and predicted labels."""
    applications_df = read_csv_table(
        spark, args.applications, APPLICATION, dict(args.csv_option)
    )
    training.run_tuned_ensemble(
        applications_df, args.layout, args.output, dict(args.csv_option)
    )


@commands.command(
    option("model", choices=list(DAILY_MODELS)),
    *TABLE_OPTIONS,
    OUTPUT_OPTION,
    option("--folds", type=int, default=N_FOLDS),
    option(
        "--range",
        nargs=4,
        action="append",
        default=[],
        metavar=("SETTING", "LOWEST", "HIGHEST", "N"),
    ),
    null_limit(EXPERIMENT_NULL_THRESHOLD),
)
def grid_search(spark: SparkSession, args: Args) -> None:
    """Tune one model by cross-validation and save the refitted best model in the model subdirectory."""
    grid = GRIDS[args.model]
    for param_name, min_value, max_value, num_values in args.range:
        grid = grid.with_range(
            param_name, float(min_value), float(max_value), int(num_values)
        )
    run_grid_search(
        load_tables_from_args(spark, args),
        args.model,
        args.output,
        grid,
        args.folds,
        args.null_limit,
    )


@commands.command(
    *TABLE_OPTIONS,
    APPLICATIONS_OPTION,
    OUTPUT_OPTION,
    null_limit(EXPERIMENT_NULL_THRESHOLD),
)
def tune(spark: SparkSession, args: Args) -> None:
    """Tune all three models, save the best of each, and use them to score labelled applications."""
    tune_and_score(
        load_tables_from_args(spark, args),
        _read_applications(spark, args),
        args.output,
        null_limit=args.null_limit,
    )


@commands.command(
    *TABLE_OPTIONS,
    OUTPUT_OPTION,
    option(
        "--models", nargs="+", choices=list(DAILY_MODELS), default=list(DAILY_MODELS)
    ),
    option(
        "--settings-from",
        action="append",
        default=[],
        metavar="MODEL",
        help="take the settings of saved models",
    ),
    option(
        "--set",
        type=name_and_value,
        action="append",
        default=[],
        metavar="MODEL.SETTING=VALUE",
    ),
    option(
        "--slots",
        type=int,
        help="size of the hashed vector; by default the number of input columns",
    ),
    null_limit(DAILY_NULL_THRESHOLD),
)
def train(spark: SparkSession, args: Args) -> None:
    """Fit models on all applications and save them for scoring."""
    scorer = scoring.train_scorer(
        load_tables_from_args(spark, args),
        _model_settings(spark, args),
        args.null_limit,
        args.slots,
    )
    scorer.save(spark, args.output)


@commands.command(
    option("--model", required=True, help="output of the train command"),
    APPLICATIONS_OPTION,
    *TABLE_OPTIONS,
    OUTPUT_OPTION,
)
def score(spark: SparkSession, args: Args) -> None:
    """Score new applications with saved models."""
    scoring.publish_scores(
        args.model,
        _read_applications(spark, args),
        load_tables_from_args(spark, args),
        args.output,
    )


@commands.command(*TABLE_OPTIONS, *FEED_OPTIONS, APPLICATIONS_OPTION, OUTPUT_OPTION)
def retrain(spark: SparkSession, args: Args) -> None:
    """Retrain with the feed merged in, and compare with the old model on held-out applications."""
    scoring.run_retraining(
        load_tables_from_args(spark, args),
        feed_lines(spark, args),
        _read_applications(spark, args),
        args.output,
    )


@commands.command(
    option(
        "name",
        choices=sorted(get_all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    ),
    option("--tables", required=True, help="folder of <table>.parquet"),
    *RESULT_OPTIONS,
)
def query(spark: SparkSession, args: Args) -> None:
    """Run a predefined query."""
    deliver(get_all_queries()[args.name](spark, args.tables), args)


@commands.command()
def list_queries(spark: SparkSession, args: Args) -> None:
    """List the predefined queries and their descriptions."""
    for name, query_fn in get_all_queries().items():
        print(f"{name}: {query_fn.__doc__}")
