"""Run a job from the command line.

    python -m jobfeed list
    python -m jobfeed run daily_vacancy_run /data/landing --output /data/out/daily_groups
    spark-submit --py-files jobfeed.zip jobfeed/cli.py run mart_average_salary /data/landing --show 20

``run`` builds (or joins) a session, runs the job over the landed tables in
``data_dir`` and either shows rows or writes the result as Parquet to a new
path.
"""

from __future__ import annotations

import argparse
import sys

from jobfeed.plans import blocks, core, crawl, feed, graphs, history, models, pipeline, rates, salary
from jobfeed.streaming import jobs as streaming

JOBS = {
    f.__name__: f for f in [
        core.load_rate_table, core.cleanse_vacancies, core.clean_keep_one_sided, core.mart_average_salary,
        core.mart_demand, core.mart_weekday_activity, core.mart_preview, core.dedup_raw_vacancies,
        core.lenient_id_cast, core.experience_years, core.salary_in_roubles, core.calendar_parts,
        core.fx_rate_lookup, core.csv_handoff_roundtrip,
        salary.salary_by_experience, salary.salary_by_employment, salary.salary_rollup_region_title,
        salary.weekday_hour_heatmap, salary.employer_salary_leaderboard, salary.salary_histogram,
        salary.salary_median_by_title, salary.approx_salary_quantiles_by_region, salary.weekly_salary_trend,
        salary.top_titles_per_region, salary.region_salary_rank, salary.salary_anomaly_flags,
        salary.gross_net_salary_by_title, salary.salary_by_role_tag, salary.experience_mix_by_region,
        feed.currency_mix_by_region, feed.salary_disclosure_by_region, feed.role_tag_counts,
        feed.snippet_term_counts, feed.title_variant_groups, feed.employer_name_conflicts,
        feed.data_quality_profile, feed.quarantine_invalid_records, feed.rate_coverage_check,
        feed.stratified_sample_by_region, feed.title_clusters, feed.remote_share_by_region,
        crawl.paged_search_kept_items, crawl.crawl_health_daily, crawl.keyword_coverage,
        crawl.keyword_overlap_pairs, crawl.page_depth_stats, crawl.keyword_day_over_day,
        crawl.rolling_7day_demand, crawl.top_employers_by_postings, crawl.approx_distinct_vacancies_by_region,
        crawl.approx_distinct_employers_by_keyword,
        history.vacancy_lifetime, history.daily_new_and_disappeared, history.late_arrivals,
        history.duplicate_row_audit, history.publish_fetch_lag, history.vacancy_current_state_upsert,
        history.vacancy_version_history, history.archived_share_by_run_date, history.title_time_to_close,
        rates.rate_daily_changes, rates.rate_document_validation, rates.rates_asof_conversion,
        pipeline.daily_extract_and_land, pipeline.land_snapshot_if_absent, pipeline.daily_vacancy_run,
        pipeline.backfill_run_dates, pipeline.publish_salary_mart_jdbc, pipeline.merge_snapshot_history,
        pipeline.snapshot_json_scan, pipeline.union_batches,
        streaming.stream_clean_vacancies, streaming.stream_weekday_activity, streaming.stream_landing_counts,
        streaming.stream_current_state_upsert,
        graphs.keyword_components, graphs.repost_chains, models.salary_prediction, models.experience_classifier,
        blocks.flattened_items, blocks.clean_table, blocks.distinct_vacancy_items, blocks.salary_midpoints,
        blocks.rate_entries_parsed, blocks.snapshot_items, blocks.conformed_salary_mart,
    ]
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jobfeed", description="Job-vacancy analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding the landed Parquet tables")
    run.add_argument("--output", help="write the result as Parquet to this new path")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    from jobfeed.session import build_session

    spark = build_session(args.master, app_name=f"jobfeed-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
