"""DuckDB reference queries that the tests compare with the output of each job or report.

Each statement is stored in `sql/` next to its implementation, is named after the corresponding
function, and may use the common table expressions (CTEs) in `common.sql`.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def with_common_ctes(query: str) -> str:
    """Prepend the shared CTEs to `query` so it can run against views named after the tables."""
    common_ctes = (PACKAGE_DIR / "common.sql").read_text(encoding="utf-8")
    return f"{common_ctes}\nSELECT * FROM (\n{query}\n)"


def load_statements(folder: Path = PACKAGE_DIR) -> dict[str, str]:
    """Load every SQL statement from the packages in `folder`, keyed by name."""
    paths = sorted(folder.glob("*/sql/*.sql"))
    return {
        path.stem: with_common_ctes(path.read_text(encoding="utf-8")) for path in paths
    }
