"""The CSV dialect for all reads and writes: RFC 4180, with field values preserved exactly.

Spark's defaults would trim fields, escape quotes with a backslash, end a record at a quoted line
break, and write timestamps in the session time zone.
"""

_COMMON_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# charToEscapeQuoteEscaping defaults to NUL, which the parser would then drop from quoted fields.
READ_OPTIONS = _COMMON_OPTIONS | {"multiLine": "true", "charToEscapeQuoteEscaping": '"'}
WRITE_OPTIONS = _COMMON_OPTIONS | {"emptyValue": ""}

# Lineage column that records each row's source file.
SOURCE_FILE_COLUMN = "_input_file"
# The partition columns, and all the columns that jobs add to the source schema.
PARTITION_COLUMNS = ("date", "run_no")
JOB_COLUMNS = (SOURCE_FILE_COLUMN, *PARTITION_COLUMNS)
# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
