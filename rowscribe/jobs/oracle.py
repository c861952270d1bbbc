"""DuckDB SQL stating what jobs return, over views named like the tables.

Each statement lives beside its job; this maps job names to them."""

from rowscribe.jobs import cells, documents, paths, tables

ORACLE_SQL: dict[str, str] = {
    "typed_cells": cells.TYPED_CELLS_SQL,
    "float_cells": cells.FLOAT_CELLS_SQL,
    "boolean_cells": cells.BOOLEAN_CELLS_SQL,
    "quoted_null_token": cells.QUOTED_NULL_TOKEN_SQL,
    "zero_null_token": cells.ZERO_NULL_TOKEN_SQL,
    "formatted_null": cells.FORMATTED_NULL_SQL,
    "normalise_newlines": cells.NORMALISE_NEWLINES_SQL,
    "newline_to_crlf": cells.NEWLINE_TO_CRLF_SQL,
    "quote_cells": cells.QUOTE_CELLS_SQL,
    "single_quote_enclosure": cells.SINGLE_QUOTE_ENCLOSURE_SQL,
    "unquoted_cells": cells.UNQUOTED_CELLS_SQL,
    "custom_delimiter": cells.CUSTOM_DELIMITER_SQL,
    "multi_char_delimiter_unquoted": cells.MULTI_CHAR_DELIMITER_UNQUOTED_SQL,
    "custom_eol": cells.CUSTOM_EOL_SQL,
    "eol_inside_cells": cells.EOL_INSIDE_CELLS_SQL,
    "backslash_before_quote": cells.BACKSLASH_BEFORE_QUOTE_SQL,
    "plain_quote_doubling": cells.PLAIN_QUOTE_DOUBLING_SQL,
    "formatted_columns": cells.FORMATTED_COLUMNS_SQL,
    "pick_columns": cells.PICK_COLUMNS_SQL,
    "passthrough_rows": cells.PASSTHROUGH_ROWS_SQL,
    "header_row": cells.HEADER_ROW_SQL,
    "footer_row": cells.FOOTER_ROW_SQL,
    "bom_before_header": cells.BOM_BEFORE_HEADER_SQL,
    "separator_hint": cells.SEPARATOR_HINT_SQL,
    "separator_hint_literal": cells.SEPARATOR_HINT_LITERAL_SQL,
    "null_token": cells.NULL_TOKEN_SQL,
    "skip_empty_rows": cells.SKIP_EMPTY_ROWS_SQL,
    "export_orders_with_customer": tables.EXPORT_ORDERS_WITH_CUSTOMER_SQL,
    "export_pages_html": tables.EXPORT_PAGES_HTML_SQL,
    "export_documents_with_labels": tables.EXPORT_DOCUMENTS_WITH_LABELS_SQL,
    "export_customer_semicolon": tables.EXPORT_CUSTOMER_SEMICOLON_SQL,
    "export_articles_with_authors": tables.EXPORT_ARTICLES_WITH_AUTHORS_SQL,
    "export_article_index": tables.EXPORT_ARTICLE_INDEX_SQL,
    "export_articles_with_totals": tables.EXPORT_ARTICLES_WITH_TOTALS_SQL,
    "export_articles_custom_dialect": tables.EXPORT_ARTICLES_CUSTOM_DIALECT_SQL,
    "export_articles_single_file": tables.EXPORT_ARTICLES_SINGLE_FILE_SQL,
    "export_lineitem_bulk": tables.EXPORT_LINEITEM_BULK_SQL,
    "export_lineitem_ordered": tables.EXPORT_LINEITEM_ORDERED_SQL,
    "export_conversations_tilde": tables.EXPORT_CONVERSATIONS_TILDE_SQL,
    "export_events_props_field": tables.EXPORT_EVENTS_PROPS_FIELD_SQL,
    "export_embedding_elements": tables.EXPORT_EMBEDDING_ELEMENTS_SQL,
    "ordered_union_all": documents.ORDERED_UNION_ALL_SQL,
    "select_named_dataset": documents.SELECT_NAMED_DATASET_SQL,
    "select_all_datasets": documents.SELECT_ALL_DATASETS_SQL,
    "export_region_nation_supplier": documents.EXPORT_REGION_NATION_SUPPLIER_SQL,
    "export_authors_and_articles": documents.EXPORT_AUTHORS_AND_ARTICLES_SQL,
    "ordered_export_by_created": documents.ORDERED_EXPORT_BY_CREATED_SQL,
    "write_document_folder": documents.WRITE_DOCUMENT_FOLDER_SQL,
    "export_template_layout": documents.EXPORT_TEMPLATE_LAYOUT_SQL,
    "export_sheets_separately": documents.EXPORT_SHEETS_SEPARATELY_SQL,
    "nested_paths": paths.NESTED_PATHS_SQL,
    "optional_fields": paths.OPTIONAL_FIELDS_SQL,
    "computed_column": paths.COMPUTED_COLUMN_SQL,
    "json_text_paths": paths.JSON_TEXT_PATHS_SQL,
    "lenient_missing_path": paths.LENIENT_MISSING_PATH_SQL,
    "timestamp_cells": paths.TIMESTAMP_CELLS_SQL,
    "export_authors_with_article_counts": tables.EXPORT_AUTHORS_WITH_ARTICLE_COUNTS_SQL,
    "export_orders_by_status": tables.EXPORT_ORDERS_BY_STATUS_SQL,
}
