"""See every frame that a job writes or collects, and not only the one that it returns."""

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


class PlanRecorder(list):
    """The frames that were computed."""

    @property
    def text(self):
        """Their physical plans."""
        return "\n".join(
            rows._jdf.queryExecution().sparkPlan().toString() for rows in self
        )

    @property
    def stored_files(self):
        """The files of stored tables that any of them reads."""
        return {
            file for rows in self for file in rows.inputFiles() if "/tables/" in file
        }

    def shuffled_rows(self):
        """How many rows they put through shuffles, found by computing each of them again."""
        return self._measured("Exchange", "shuffleRecordsWritten")

    def scanned_rows(self):
        """How many rows they read from files, found by computing each of them again."""
        return self._measured(("Scan parquet", "BatchScan"), "numOutputRows")

    def shuffles_of(self, column):
        """For each planned shuffle that carries this column, all the columns that it carries."""
        plans = [rows.select("*")._jdf.queryExecution().executedPlan() for rows in self]
        return [
            found
            for plan in plans
            for found in _iter_shuffled_columns(plan)
            if column in found
        ]

    def _measured(self, kinds, metric):
        total = 0
        for rows in list(self):
            plan = rows.select("*")._jdf.queryExecution().executedPlan()
            plan.execute().count()
            total += _sum_metric(plan, kinds, metric)
        return total


def _iter_shuffled_columns(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.executedPlan()
    if node.nodeName() == "Exchange":
        yield set(node.schema().fieldNames())
    children = node.children()
    for at in range(children.size()):
        yield from _iter_shuffled_columns(children.apply(at))


def _sum_metric(node, kinds, metric):
    kind = node.nodeName()
    if kind == "AdaptiveSparkPlan":
        return _sum_metric(node.executedPlan(), kinds, metric)
    if kind.endswith("QueryStage"):
        return _sum_metric(node.plan(), kinds, metric)
    own = node.metrics().apply(metric).value() if kind.startswith(kinds) else 0
    children = [node.children().apply(at) for at in range(node.children().size())]
    return own + sum(_sum_metric(child, kinds, metric) for child in children)


def record_plans(monkeypatch):
    """From now on, note each frame before it is written as Parquet or collected."""
    plans = PlanRecorder()
    write = DataFrameWriter.parquet
    collect = DataFrame.collect

    def noted_write(writer, *arguments, **options):
        plans.append(writer._df)
        write(writer, *arguments, **options)

    def noted_collect(rows):
        plans.append(rows)
        return collect(rows)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted_write)
    monkeypatch.setattr(DataFrame, "collect", noted_collect)
    return plans
