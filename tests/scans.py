"""Recording which stored tables the actions of a job read."""

from pyspark.sql.classic.dataframe import DataFrame

from demandloom.sources.outputs import OutputFolder


def record_scans(monkeypatch):
    """Start recording. The function returned lists the executed DataFrames that read a table."""
    executed = []

    def watch(owner, action):
        original = getattr(owner, action)

        def recording(*arguments, **options):
            rows = next(
                argument for argument in arguments if isinstance(argument, DataFrame)
            )
            executed.append((rows, rows.inputFiles()))
            return original(*arguments, **options)

        monkeypatch.setattr(owner, action, recording)

    watch(OutputFolder, "write")
    for action in ("checkpoint", "collect", "count"):
        watch(DataFrame, action)

    def scans_of(table):
        return [
            rows
            for rows, files in executed
            if any(f"/{table}/" in file for file in files)
        ]

    return scans_of
