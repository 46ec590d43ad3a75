"""Pure-Python reference implementations that compute expected query results without using the library or its SQL."""

import inspect

from tests.plain_loops import monthly, prices, returns, rules

# Each function takes a data folder and produces tuples in the query's column order.
REFERENCE_IMPLEMENTATIONS = {
    name.removeprefix("expected_"): function
    for module in (monthly, prices, returns, rules)
    for name, function in inspect.getmembers(module)
    if name.startswith("expected_")
}
