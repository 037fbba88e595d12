"""Period-end audit job that produces six reports in sequence and a conclusion for each month."""

import logging

from pyspark.sql import DataFrame

from ledgerloom.banks import ITAU
from ledgerloom.functions import keywords
from ledgerloom.models import tables
from ledgerloom.models.silver import MOVEMENT_KEY, filter_movements
from ledgerloom.quality import reconcile
from ledgerloom.reports import cycles, imbalance, investments
from ledgerloom.session import run_in_parallel
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def run_audit(
    warehouse: Warehouse, raw: DataFrame, output_dir: str, bank: str = ITAU.code
) -> DataFrame:
    """Write one bank's audit reports to a new directory and return the conclusions.

    The warehouse is not modified. Later reports read the saved output of earlier ones.
    Descriptions are scanned once for all keywords; each report then filters for its own.
    """
    spark = warehouse.spark
    silver, fact, monthly = map(
        warehouse.read, (tables.SILVER, tables.FACT, tables.MONTHLY)
    )
    movements = filter_movements(silver, bank)
    outputs: dict[str, DataFrame] = {}

    def write_report(title: str, **sections: DataFrame) -> None:
        def write_section(name: str) -> None:
            path = f"{output_dir}/{title}/{name}"
            sections[name].write.parquet(path)
            outputs[name] = spark.read.schema(sections[name].schema).parquet(path)

        run_in_parallel(spark, write_section, sections)
        logger.info("%s: wrote %s", title, ", ".join(sections))

    write_report(
        "1_reconciliation",
        layers=reconcile.reconcile_layers(raw, silver, monthly, bank),
        by_movement_type=reconcile.summarize_by_movement_type(movements),
    )
    write_report(
        "2_row_flow", row_flow=reconcile.row_flow(raw, silver, fact, monthly, bank)
    )

    any_keyword = keywords.union_keywords(*keywords.KEYWORD_SETS.values())
    keyword_movements = materialize(
        movements.filter(any_keyword.found_in()).select(*MOVEMENT_KEY, "description")
    )
    write_report(
        "3_exact_cycles",
        descriptions=investments.descriptions(keyword_movements),
        exact=cycles.find_exact_cycles(movements),
    )
    write_report(
        "3_exact_cycles", tally=cycles.count_exact_cycles(movements, outputs["exact"])
    )

    write_report(
        "4_keyword_cycles",
        keyword=cycles.find_keyword_cycles(keyword_movements),
        monthly_impact=cycles.compute_monthly_impact(keyword_movements),
    )

    write_report(
        "5_deep_cycles",
        frequency=investments.frequency(keyword_movements),
        six_month=cycles.six_month_cycles(movements),
        open_ended=cycles.find_open_ended_cycles(movements),
    )
    counts = outputs["six_month"].groupBy("holder_id").count()
    summary = cycles.summarize_cycles(
        movements, outputs["frequency"], counts, outputs["open_ended"]
    )
    write_report("5_deep_cycles", summary=summary)

    account_months = materialize(imbalance.aggregate_account_months(movements))
    write_report(
        "6_monthly_imbalance",
        investments=investments.by_month(keyword_movements),
        recent_months=imbalance.get_recent_months(account_months),
        conclusions=imbalance.conclusions(
            account_months, outputs["keyword"], outputs["layers"], outputs["row_flow"]
        ),
    )
    return outputs["conclusions"]
