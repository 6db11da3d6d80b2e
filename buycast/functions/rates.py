"""SQL expressions for ratios whose denominator may be zero."""


def conversion_ratio(purchases: str, actions: str) -> str:
    """Return SQL for unsmoothed purchases per action: infinity with no actions, null for 0 / 0."""
    return (
        f"CASE WHEN {actions} > 0 THEN {purchases} / {actions} "
        f"WHEN {purchases} > 0 THEN double('Infinity') END"
    )


def share(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator``, or 0 if the denominator is zero or null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def f11(
    hits: str = "hits", listed: str = "n_predicted", buyers: str = "n_truth"
) -> str:
    """Return SQL for the F-measure that weights precision five times as much as recall."""
    return share(f"6 * {hits}", f"5 * {listed} + {buyers}")


def ranking_metric_exprs(listed: str = "n_predicted") -> dict[str, str]:
    """Return SQL for precision, recall and F11 at k = ``listed``, from ``hits`` and ``n_truth``."""
    return {
        "precision_rate": share("hits", listed),
        "recall_rate": share("hits", "n_truth"),
        "f11": f11(listed=listed),
    }
