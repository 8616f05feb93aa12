"""Exceptions raised when a job's input cannot produce a meaningful result."""


class InputError(Exception):
    """A required input is missing or unusable."""


class MissingFieldsError(InputError):
    """A file is missing required columns; ``fields`` lists all of them."""

    def __init__(self, source: str, fields: list[str]):
        super().__init__(f"{source} lacks required fields: {', '.join(fields)}")
        self.fields = fields
