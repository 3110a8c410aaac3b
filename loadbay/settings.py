"""Validate a job's required settings before it reads or writes any data."""


class MissingSettings(ValueError):
    """Raised when required settings are missing or empty; ``names`` lists all of them."""

    def __init__(self, names: list[str]):
        super().__init__(f"missing or empty settings: {', '.join(names)}")
        self.names = names


def require_settings(**settings: object) -> None:
    """Raise ``MissingSettings`` if any given setting is ``None`` or an empty string."""
    missing = [name for name, value in settings.items() if value is None or value == ""]
    if missing:
        raise MissingSettings(missing)
