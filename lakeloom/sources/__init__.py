"""Source systems: a folder of exported table files, or a JDBC database.

Both offer the same calls (``read``, ``read_changed``, ``preview``, ``read_slices``,
``catalog_tables``, ``catalog_key_columns``), so the loader does not care which it talks to.
"""

from lakeloom.sources.files import FolderSource
from lakeloom.sources.jdbc import JdbcSource

__all__ = ["FolderSource", "JdbcSource"]
