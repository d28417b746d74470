"""Row-by-row Python reference implementation of the three layers. Spark only evaluates the SQL in the configs."""

import csv
import json
import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tests.support.compare import collect_records
from tierworks.runtime import create_local_df


def non_blank_lines(content):
    lines = (
        line.removesuffix("\r") for line in content.removeprefix("\ufeff").split("\n")
    )
    return [line for line in lines if line.strip()]


def parse_csv_header(content):
    return next(csv.reader(non_blank_lines(content)), [])


def parse_csv_records(content):
    header = parse_csv_header(content)
    for values in csv.reader(non_blank_lines(content)[1:]):
        yield {
            header[i] if i < len(header) else f"_c{i}": value or None
            for i, value in enumerate(values)
        }


def json_members(line):
    """Parse the fields of a complete JSON object, keeping values other than strings and nulls as raw JSON text."""
    try:
        parsed = json.loads(line, parse_constant=int)
    except ValueError:
        return {}
    if not isinstance(parsed, dict):
        return {}
    members = {}
    remaining = line.strip()[1:]
    decode = json.JSONDecoder().raw_decode
    while (remaining := remaining.lstrip(", \t\r\n")) != "}":
        name, end = decode(remaining)
        remaining = remaining[end:].lstrip(": \t\r\n")
        value, end = decode(remaining)
        members[name] = (
            value if value is None or isinstance(value, str) else remaining[:end]
        )
        remaining = remaining[end:]
    return members


def parse_file(file, file_format):
    content = file["file_content"]
    return list(
        parse_csv_records(content)
        if file_format == "csv"
        else map(json_members, non_blank_lines(content))
    )


def list_source_files(files, source_path):
    source_files = (file for file in files if file["file_path"].startswith(source_path))
    return sorted(
        source_files, key=lambda file: (file["arrived_at"], file["file_path"])
    )


def infer_initial_columns(files, source_path, file_format):
    for file in list_source_files(files, source_path):
        if file_format == "csv":
            columns = parse_csv_header(file["file_content"])
        else:
            columns = sorted(
                {name for record in parse_file(file, "json") for name in record}
            )
        if columns:
            return columns
    return []


def bronze_records(files, source_path, file_format, columns, required=()):
    for file in list_source_files(files, source_path):
        for record in parse_file(file, file_format):
            extra_columns = sorted(record.keys() - set(columns))
            rescued = {
                name: record[name] for name in extra_columns if record[name] is not None
            }
            if all(record.get(name) is not None for name in required):
                yield {
                    **{name: record.get(name) for name in columns},
                    "_rescued_data": (
                        json.dumps(rescued, separators=(",", ":"), ensure_ascii=False)
                        if rescued
                        else None
                    ),
                    "file_path": file["file_path"],
                    "_metadata_time": file["file_modification_time"],
                    "arrived_at": file["arrived_at"],
                }


def feed_records(files, feed):
    return list(
        bronze_records(
            files, feed.source_path, feed.file_format, feed.columns, feed.required
        )
    )


def parse_comma_list(text):
    return re.findall(r"[^,\s]+", text or "")


def whole_number(text):
    return (
        int(text)
        if re.fullmatch(r" *[+-]?[0-9]+ *", text or "") and abs(int(text)) < 2**63
        else None
    )


def amount(text):
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", text or ""):
        return None
    value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return value if abs(value) < 10**8 else None


def day(text, shape=r"(?P<year>[0-9]{4})-(?P<month>[0-9]{2})-(?P<day>[0-9]{2})"):
    match = re.fullmatch(f" *{shape} *", text or "")
    try:
        return match and date(
            **{part: int(digits) for part, digits in match.groupdict().items()}
        )
    except ValueError:
        return None


def parse_us_date(text):
    return day(text, r"(?P<month>[0-9]{1,2})/(?P<day>[0-9]{1,2})/(?P<year>[0-9]{4})")


def history(changes, keys, values, tracked=()):
    """Build the SCD Type 2 versions of each key from dicts holding key columns, value columns and a file time."""
    changes_by_key = defaultdict(dict)
    for change in sorted(
        changes, key=lambda row: [(row[name] is not None, row[name]) for name in values]
    ):
        if None not in (key := tuple(change[name] for name in keys)):
            changes_by_key[key][change["_metadata_time"]] = change
    versions = []
    for changes_by_time in changes_by_key.values():
        previous = None
        for start, change in sorted(changes_by_time.items()):
            if (
                previous
                and tracked
                and all(previous[name] == change[name] for name in tracked)
            ):
                continue
            if previous:
                previous["__END_AT"] = start
            previous = {
                **{name: change[name] for name in (*keys, *values)},
                "__START_AT": start,
                "__END_AT": None,
            }
            versions.append(previous)
    return versions


def latest(changes, keys, values):
    return [
        version
        for version in history(changes, keys, values)
        if version["__END_AT"] is None
    ]


def bronze_tables(spark, configs, files):
    """Build the expected bronze tables from valid config rows, with the file time as the only system column."""
    tables = {}
    for config in filter(lambda config: config["is_active"], configs):
        feed_args = (files, config["source_path"], config["file_format"])
        if columns := infer_initial_columns(*feed_args):
            fields = [StructField(name, StringType()) for name in columns]
            fields.append(StructField("_metadata_time", TimestampType()))
            records = bronze_records(
                *feed_args, columns, parse_comma_list(config["data_quality_rules"])
            )
            tables[f"{config['dwh_file']}.bronze.{config['table_name']}"] = (
                _create_dataframe(spark, records, fields)
            )
    return tables


def silver_tables(spark, configs, bronze_dfs):
    """Build the expected silver tables from valid config rows."""
    tables = {}
    for config in filter(
        lambda config: config["is_active"]
        and config["source_bronze_table"] in bronze_dfs,
        configs,
    ):
        source_df = bronze_dfs[config["source_bronze_table"]]
        columns = source_df.columns
        for old_name, new_name in _parse_json_field(config, "column_mappings").items():
            columns = [
                new_name if name.lower() == old_name.lower() else name
                for name in columns
            ]
        staged_df = _apply_drop_rules(
            _apply_expressions(
                source_df.toDF(*columns), _parse_json_field(config, "transformations")
            ),
            config,
        )
        if "birthday" in _parse_json_field(config, "transformations"):
            staged_df = staged_df.drop("bdate")
        fields = staged_df.drop("_metadata_time").schema.fields
        keys = [
            field.name
            for field in fields
            if field.name.lower() in map(str.lower, config["cdc_keys"])
        ]
        values = [field.name for field in fields if field.name not in keys]
        if config["scd_type"] == 2:
            fields = [
                *fields,
                StructField("__START_AT", TimestampType()),
                StructField("__END_AT", TimestampType()),
            ]
        versions = (history if config["scd_type"] == 2 else latest)(
            collect_records(staged_df), keys, values
        )
        tables[config["target_silver_table"]] = _create_dataframe(
            spark, versions, fields
        )
    return tables


def gold_tables(spark, configs, silver_dfs):
    """Build the expected gold marts from valid config rows, using at most one SQL join per mart."""
    tables = dict(silver_dfs)
    for config in [config for config in configs if config["is_active"]] * 3:
        source_names, join = _parse_json_field(
            config, "source_tables"
        ), _parse_json_field(config, "join_config")
        if config["target_gold_table"] in tables or not tables.keys() >= set(
            source_names
        ):
            continue
        df, *other_dfs = (
            _apply_filters(tables[name], _parse_json_field(config, "filters"))
            for name in source_names
        )
        if join:
            left_alias = join.get("left_table", "t1")
            right_alias = join.get("right_table", "t2")
            how = join.get("type", "").replace("_", " ")
            query = f"SELECT * FROM {{one}} AS {left_alias} {how} JOIN {{two}} AS {right_alias} ON {join['condition']}"
            df = spark.sql(query, one=df, two=other_dfs[0])
        selections = _parse_json_field(config, "column_selections")
        mart_df = _apply_expressions(df, selections).select(*selections or "*")
        if not _violates_fail_rule(mart_df, config):
            tables[config["target_gold_table"]] = _apply_drop_rules(mart_df, config)
    return {name: df for name, df in tables.items() if name not in silver_dfs}


def profile(tables):
    """Yield (table, column, row count, null count, distinct count) for each column."""
    for table_name, df in tables.items():
        for column_name, values in (
            df.drop("_metadata_time").toArrow().to_pydict().items()
        ):
            yield table_name, column_name.lower(), len(values), values.count(None), len(
                set(values) - {None}
            )


def _parse_json_field(config, name):
    return json.loads(config[name] or "{}")


def _create_dataframe(spark, rows, fields):
    return create_local_df(
        spark,
        [[row[field.name] for field in fields] for row in rows],
        StructType(fields),
    )


def _apply_expressions(df, expressions):
    for name, expression in expressions.items():
        df = df.withColumns({name: expr(expression)})
    return df


def _apply_drop_rules(df, config):
    drop_rules = [
        rule
        for rule in _parse_json_field(config, "data_quality_checks")
        if rule.get("action", "drop").lower() == "drop"
    ]
    return df.filter(
        " AND ".join(["true", *(rule["condition"] for rule in drop_rules)])
    )


def _violates_fail_rule(df, config):
    fail_rules = [
        rule
        for rule in _parse_json_field(config, "data_quality_checks")
        if rule.get("action", "").lower() == "fail"
    ]
    return any(df.filter(rule["condition"]).count() < df.count() for rule in fail_rules)


def _apply_filters(df, conditions):
    return df.filter(
        " AND ".join(
            [
                "true",
                *(condition for condition in conditions if _can_resolve(df, condition)),
            ]
        )
    )


def _can_resolve(df, condition):
    try:
        return bool(df.selectExpr(condition).columns)
    except AnalysisException:
        return False
