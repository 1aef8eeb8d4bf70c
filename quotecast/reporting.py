"""Logging of job metrics at runtime."""

import logging

LOGGER = logging.getLogger("quotecast")


def report(event: str, **figures: object) -> None:
    """Log one line for `event`. Handlers can read the raw metrics from the record's `figures`."""
    message = ", ".join(
        f"{name}={_format_value(value)}" for name, value in figures.items()
    )
    LOGGER.info("%s: %s", event, message, extra={"event": event, "figures": figures})


def _format_value(value: object) -> str:
    return f"{value:.6g}" if isinstance(value, float) else str(value)
