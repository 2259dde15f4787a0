"""Names and schemas of the archived text tables."""

from scorewire.sources.archive import ArchivedTable

DOCUMENTS = ArchivedTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = ArchivedTable("labels", "doc_id bigint, quality bigint, toxic bigint")
BENCHMARK = ArchivedTable("benchmark", "item_id bigint, text string")
PAGES = ArchivedTable("pages", "page_id bigint, url string, html string")
CONVERSATIONS = ArchivedTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

TEXT_TABLES = (DOCUMENTS, LABELS, BENCHMARK, PAGES, CONVERSATIONS)
