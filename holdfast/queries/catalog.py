"""Registry of all queries, keyed by name."""

from inspect import isfunction

from holdfast.queries import (
    corpus,
    datasets,
    forgetting,
    inference,
    learning,
    logs,
    scoring,
    steps,
    streams,
)

QUERIES = {
    name: query
    for module in (
        datasets,
        corpus,
        inference,
        scoring,
        forgetting,
        logs,
        streams,
        learning,
        steps,
    )
    for name, query in vars(module).items()
    if isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
