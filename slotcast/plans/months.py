"""Load the training history and forecast horizon for a month from an input directory."""

from datetime import date

from pyspark.sql import DataFrame

from slotcast.functions.dates import before_month, in_month
from slotcast.operators.totals import slot_totals, slot_totals_by_post
from slotcast.operators.trend import aggregate_history_to_cells, with_calendar_features
from slotcast.sources.tables import Tables


def get_slot_totals(tables: Tables) -> DataFrame:
    """Return precomputed slot totals if their path was provided, otherwise aggregate them from the history."""
    return tables.stored_slots or slot_totals(tables.history)


def slots_before(tables: Tables, month: date) -> DataFrame:
    """Return slot totals before `month` with calendar features, for training. Later volume is not read."""
    return with_calendar_features(
        get_slot_totals(tables).filter(before_month(month)), tables.calendar
    )


def get_slots_by_post_before(tables: Tables, month: date) -> DataFrame:
    """Return the `slots_before` totals partitioned by post, so splitting and model fitting avoid another shuffle."""
    slots_df = tables.stored_slots or slot_totals_by_post(tables.history)
    return with_calendar_features(slots_df.filter(before_month(month)), tables.calendar)


def cells_before(tables: Tables, month: date) -> DataFrame:
    """Aggregate volume before `month` into monthly cells, for jobs that do not need individual slot totals."""
    return aggregate_history_to_cells(
        tables.volume.filter(before_month(month)), tables.calendar
    )


def get_horizon(tables: Tables, month: date, num_months: int = 1) -> DataFrame:
    """Return the slot template with calendar features for `num_months` months starting at `month`."""
    return with_calendar_features(
        tables.slot_template.filter(in_month(month, num_months)), tables.calendar
    )
