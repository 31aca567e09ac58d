"""Keep a warehouse of support tickets, run its agents, and look at the results."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ticketmill.agents.approved_rules import REJECTED_RULES_TABLE, apply_rules
from ticketmill.agents.classifier import DEFAULT_TAXONOMY, read_taxonomy
from ticketmill.agents.costs import cost_by_agent
from ticketmill.agents.publishing import publish_approved_models
from ticketmill.agents.runner import AGENTS, run_agents
from ticketmill.agents.stand_ins import OfflineModel
from ticketmill.agents.store import AgentStore
from ticketmill.catalog import all_queries
from ticketmill.cleaning.tickets import Cleaner
from ticketmill.functions.times import WEEKDAYS
from ticketmill.monitoring.constraints import check_warehouse
from ticketmill.monitoring.runs import get_latest_runs
from ticketmill.plans.bronze import load_uploads
from ticketmill.plans.change_feed import LiveSilver
from ticketmill.plans.dashboard import run_dashboard
from ticketmill.plans.gold import refresh_gold, replay_recent_weeks
from ticketmill.plans.medallion import LAYERS, run_layers
from ticketmill.profiling.stored import (
    refresh_monthly_profiles,
    refresh_monthly_sketches,
)
from ticketmill.session import build_session, utc_now
from ticketmill.sources.datasets import INPUT_SCHEMAS
from ticketmill.sources.literals import create_small_df
from ticketmill.sources.uploads import read_uploads
from ticketmill.sources.warehouse import MODES, Warehouse


def main(command_line: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(command_line)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ticketmill").setLevel(logging.INFO)
    options.run(options)


def refresh(options: Namespace) -> None:
    """Take CSV exports through bronze and silver to the gold tables."""
    warehouse = _warehouse(options, options.divide_by_date)
    mapping = (
        AgentStore(warehouse).approved_mapping() if options.approved_mapping else None
    )
    cleaner = Cleaner(_read_optional_table(options.aliases), mapping)
    written = run_layers(
        warehouse,
        options.input,
        options.layer,
        cleaner,
        options.mode,
        uploads=(
            read_uploads(warehouse.spark, options.uploads) if options.uploads else None
        ),
        one_line_records=options.one_line_records,
        keep_missing_ids=options.keep_missing_ids,
        first_weekday=options.first_weekday,
    )
    _print_rows_written(written)


def changes(options: Namespace) -> None:
    """Merge a batch of the change feed into silver, and bring gold up to date."""
    warehouse = _warehouse(options)
    if warehouse.settings.mode != "changes":
        raise SystemExit("Refresh this warehouse with --mode changes first")
    live = LiveSilver(warehouse, Cleaner(_read_optional_table(options.aliases)))
    print(f"{live.merge(_read_optional_table(options.input))} tickets changed")
    _print_rows_written(refresh_gold(warehouse))


def upload(options: Namespace) -> None:
    """Append small CSV files with differing headers to bronze."""
    warehouse = _warehouse(options)
    files = read_uploads(warehouse.spark, options.input)
    _show(
        load_uploads(warehouse, files, options.input).orderBy("status", "file_name"),
        options,
    )


def replay(options: Namespace) -> None:
    """Recompute the latest weeks of the trend table, to pick up late tickets."""
    print(f"{replay_recent_weeks(_warehouse(options), options.day)} rows written")


def agents(options: Namespace) -> None:
    """Have a model propose cleaning rules, category mappings and gold tables."""
    terms = _read_optional_table(options.taxonomy)
    taxonomy = DEFAULT_TAXONOMY if terms is None else read_taxonomy(terms)
    if options.model == "offline":
        model = OfflineModel(taxonomy)
    else:
        model = resolve_name(options.model) if options.model else None
    store = AgentStore(_warehouse(options), _read_optional_table(options.prices))
    for report in run_agents(store, model, taxonomy, options.agent, options.context):
        _show(report, options)


def costs(options: Namespace) -> None:
    """Show what all model calls so far have cost, per agent and in total."""
    _show(cost_by_agent(AgentStore(_warehouse(options)).calls.read()), options)


def review(options: Namespace) -> None:
    """Approve or reject proposals, and list those that are still pending."""
    store = AgentStore(_warehouse(options))
    signature = {"reviewed_at": utc_now(), "reviewer_notes": options.notes}
    decisions = [
        {"proposal_id": proposal_id, "decision": decision} | signature
        for decision, ids in (
            ("APPROVED", options.approve),
            ("REJECTED", options.reject),
        )
        for proposal_id in ids
    ]
    if decisions:
        first_id = round(utc_now().timestamp() * 1e6)
        rows = [
            row | {"review_id": number}
            for number, row in enumerate(decisions, first_id)
        ]
        reviews = create_small_df(
            store.warehouse.spark, rows, INPUT_SCHEMAS["proposal_reviews"]
        )
        print(f"{store.apply_reviews(reviews)} of {len(rows)} decisions applied")
    pending = (
        store.proposals.read().filter(col("status") == "PENDING").orderBy("proposal_id")
    )
    _show(pending.select("proposal_id", "proposal_type", "proposal"), options)


def proposal(options: Namespace) -> None:
    """Print one proposal in full, to read it before deciding."""
    store = AgentStore(_warehouse(options))
    chosen = store.proposals.read().filter(col("proposal_id") == options.id)
    found = chosen.first()
    if found is None:
        raise SystemExit(f"There is no proposal {options.id}")
    print(found.proposal)
    for entry in store.entries(chosen).orderBy("raw").toLocalIterator():
        print(f"{entry.raw!r} -> {entry.canonical}")


def rules(options: Namespace) -> None:
    """Apply the approved cleaning rules to a copy of bronze, and list those that cannot run."""
    warehouse = _warehouse(options)
    apply_rules(
        warehouse, warehouse.bronze.read(), AgentStore(warehouse).proposals.read()
    )
    _show(warehouse.read(REJECTED_RULES_TABLE), options)


def publish(options: Namespace) -> None:
    """Build the gold tables of approved proposals."""
    warehouse = _warehouse(options)
    _show(
        publish_approved_models(warehouse, AgentStore(warehouse).proposals.read()),
        options,
    )


def profile(options: Namespace) -> None:
    """Bring bronze's stored monthly profiles up to date."""
    warehouse = _warehouse(options)
    if options.exact:
        profiles = refresh_monthly_profiles(warehouse, warehouse.bronze.read())
    else:
        profiles = refresh_monthly_sketches(warehouse)
    _show(profiles.orderBy(desc("load_month"), "column_name"), options)


def check(options: Namespace) -> None:
    """Count the rows of bronze and silver that break each constraint."""
    _show(check_warehouse(_warehouse(options)).orderBy(desc("violations")), options)


def runs(options: Namespace) -> None:
    """Show the latest runs."""
    _show(get_latest_runs(_warehouse(options).log.runs(), options.rows), options)


def show(options: Namespace) -> None:
    """Show a stored table."""
    _show(_warehouse(options).read(options.table), options)


def compact(options: Namespace) -> None:
    """Rewrite a table of many small writes as one, and list the folders that it no longer uses."""
    table = _warehouse(options).open(options.table)
    table.compact()
    print(*table.obsolete_folders(), sep="\n")


def dashboard(options: Namespace) -> None:
    """Show the dashboard's figures straight from CSV exports, without a warehouse."""
    cleaner = Cleaner(_read_optional_table(options.aliases))
    for name, panel in run_dashboard(build_session(), options.input, cleaner).items():
        print(name)
        _show(panel, options)


def query(options: Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    result = all_queries()[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result, options)


def queries(options: Namespace) -> None:
    """List the ready-made queries."""
    for name, function in all_queries().items():
        print(f"{name:<28}{function.__doc__.splitlines()[0]}")


def _warehouse(options: Namespace, divide_by_date: bool = False) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.site, divide_by_date)


def _read_optional_table(path: str | None) -> DataFrame | None:
    return build_session().read.parquet(path) if path else None


def _print_rows_written(written: dict[str, int]) -> None:
    for table, rows in written.items():
        print(f"{table}: {rows} rows written")


def _show(rows: DataFrame, options: Namespace) -> None:
    rows.show(options.rows, truncate=options.width)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ticketmill", description=__doc__)
    parser.add_argument("--rows", type=int, default=20, help="rows to show of a result")
    parser.add_argument(
        "--width", type=int, default=80, help="characters to show of a value"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[Namespace], None], needs_warehouse: bool = True
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if needs_warehouse:
            added.add_argument("warehouse", help="the folder of the stored tables")
            added.add_argument(
                "--site", default="main", help="the site's name in the run log"
            )
        return added

    command = add(refresh)
    command.add_argument("input", nargs="?", help="a CSV export, or a folder of them")
    command.add_argument("--layer", choices=LAYERS, help="run only this layer")
    command.add_argument("--mode", choices=MODES, help="how to keep silver from now on")
    command.add_argument(
        "--first-weekday", choices=WEEKDAYS, help="where weeks start from now on"
    )
    command.add_argument(
        "--keep-missing-ids",
        action=BooleanOptionalAction,
        help="make each record without an id a ticket of its own, from now on",
    )
    command.add_argument(
        "--uploads", help="a folder of small files, of which bad ones are skipped"
    )
    command.add_argument(
        "--one-line-records",
        action="store_true",
        help="no field has a line break; split files",
    )
    command.add_argument("--aliases", help="a Parquet table of spelling and full_name")
    command.add_argument(
        "--approved-mapping", action="store_true", help="apply it in silver"
    )
    command.add_argument(
        "--divide-by-date", action="store_true", help="partition new tables"
    )

    command = add(changes)
    command.add_argument("input", help="a Parquet table of changes")
    command.add_argument("--aliases", help="a Parquet table of spelling and full_name")

    add(upload).add_argument("input", help="the folder of uploaded files")
    add(replay).add_argument(
        "day", type=date.fromisoformat, help="the last day to cover"
    )

    command = add(agents)
    command.add_argument(
        "--model", help="'offline', or a callable named as package.module:name"
    )
    command.add_argument("--agent", choices=AGENTS, help="run only this agent")
    command.add_argument(
        "--taxonomy", help="a Parquet table of term_id, term and category"
    )
    command.add_argument(
        "--prices", help="a Parquet table of model, price_in and price_out"
    )
    command.add_argument(
        "--context", default="", help="what gold tables should tell the business"
    )

    command = add(review)
    command.add_argument("--approve", type=int, nargs="+", default=[], metavar="ID")
    command.add_argument("--reject", type=int, nargs="+", default=[], metavar="ID")
    command.add_argument("--notes", help="the reason for these decisions")

    add(proposal).add_argument("id", type=int, help="the proposal's id")
    add(publish)
    add(rules)
    add(costs)
    add(profile).add_argument(
        "--exact", action="store_true", help="count instead of sketching"
    )
    add(check)
    add(runs)
    add(show).add_argument("table", help="such as gold.sla_performance")
    add(compact).add_argument("table", help="such as bronze.raw_tickets")

    command = add(dashboard, needs_warehouse=False)
    command.add_argument("input", help="a CSV export, or a folder of them")
    command.add_argument("--aliases", help="a Parquet table of spelling and full_name")

    command = add(query, needs_warehouse=False)
    command.add_argument("name", choices=all_queries(), metavar="name")
    command.add_argument("data", help="the folder of input tables")
    command.add_argument("--output", help="a new folder to write the whole result to")

    add(queries, needs_warehouse=False)
    return parser
