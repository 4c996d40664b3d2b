"""DuckDB SQL for rounding reported metrics."""


def round_half_even(value: str, decimals: int) -> str:
    """Return a SQL expression that rounds ``value`` half-even to ``decimals`` places.

    The value is first rounded to nine decimal places, and the rounding uses decimal arithmetic.
    """
    scale = 10**decimals
    return f"(round_even(({value})::DECIMAL(28, 9) * {scale}, 0)::DOUBLE / {scale} + 0)"
