"""Exceptions raised when a job's input fails validation."""


class RefusedInputError(ValueError):
    """Base class for invalid input that would produce incorrect results."""


class DuplicateKeyError(RefusedInputError):
    """A table has duplicate keys, so joining on them would multiply rows."""


class LeakageError(RefusedInputError):
    """A model would score a cutoff at which its training labels were not yet known."""


class MissingClassError(RefusedInputError):
    """The training data lacks either positive (buyer) or negative (non-buyer) examples."""


class FeatureMismatchError(RefusedInputError):
    """A dataset's feature columns do not match the expected schema."""


class SettingsMismatchError(RefusedInputError):
    """The current settings differ from those used to create the table being updated."""
