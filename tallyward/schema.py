"""Column names, types and length limits for the billing data.

A *visit* is one procedure billed to one customer on one day. Its fields keep their Portuguese
names: ``data_atend`` service date, ``cliente_id`` customer, ``operadora`` insurer,
``procedimento`` procedure, ``categoria`` category, ``uf`` state, ``qtde`` quantity,
``preco_unitario`` unit price and ``receita`` revenue.
"""

# Business key of a visit. All key comparisons are null-safe.
VISIT_KEY = ("data_atend", "cliente_id", "procedimento")

# Columns updated by an upsert.
VISIT_VALUES = ("operadora", "categoria", "qtde", "preco_unitario", "receita")

# Maps each column to its header name in the source files, in the standard column order.
FEED_HEADERS = {
    "data_atend": "Data",
    "cliente_id": "ClienteId",
    "operadora": "Operadora",
    "procedimento": "Procedimento",
    "categoria": "Categoria",
    "qtde": "Qtde",
    "preco_unitario": "PrecoUnitario",
    "uf": "UF",
    "receita": "Receita",
}
DIMENSION_HEADERS = {"cliente_id": "ClienteId", "segmento": "Segmento"}
MAPPING_HEADERS = {"de": "De", "para": "Para"}

# Inbox folders in ingest order: provider system files first, then insurer files.
PROVIDER_FOLDER = "sistema"
INSURER_FOLDER = "operadoras"
INBOX_FOLDERS = (PROVIDER_FOLDER, INSURER_FOLDER)

# Maximum length in characters (code points) of each string column in the stored table.
LENGTH_LIMITS = {"cliente_id": 50, "operadora": 50, "procedimento": 50, "categoria": 10}

LABEL_COLUMNS = ("cliente_id", "operadora", "procedimento", "categoria", "uf")
NUMBER_COLUMNS = ("qtde", "preco_unitario", "receita")
DETAIL_COLUMNS = ("data_atend", *LABEL_COLUMNS, *NUMBER_COLUMNS)
VISIT_COLUMNS = ("data_atend", *LENGTH_LIMITS, *NUMBER_COLUMNS)

# Amounts are decimals so that sums are deterministic regardless of partitioning.
# Reports use four decimal places; the stored table uses two.
AMOUNT_TYPE = "decimal(18,4)"
AMOUNT_SUM_TYPE = "decimal(28,4)"
MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"

FEED_SCHEMA = "seq bigint, file_path string, received_at timestamp_ntz, " + ", ".join(
    f"{name} string" for name in FEED_HEADERS
)
VISIT_SCHEMA = (
    "data_atend date, cliente_id string, operadora string, procedimento string, categoria string, "
    f"qtde int, preco_unitario {MONEY_TYPE}, receita {MONEY_TYPE}"
)
STORED_SCHEMA = f"id bigint, {VISIT_SCHEMA}, load_date timestamp_ntz"
STAGED_SCHEMA = f"batch_id bigint, {VISIT_SCHEMA}"
DETAIL_SCHEMA = (
    "data_atend date, cliente_id string, operadora string, procedimento string, categoria string, "
    f"uf string, qtde {AMOUNT_TYPE}, preco_unitario {AMOUNT_TYPE}, receita {AMOUNT_TYPE}, segmento string"
)
DIMENSION_SCHEMA = "cliente_id string, segmento string"
MAPPING_SCHEMA = "de string, para string"
LOAD_LOG_SCHEMA = (
    "id bigint, execucao timestamp_ntz, linhas_lidas bigint, linhas_persistidas bigint, "
    f"p90_receita {MONEY_TYPE}, observacao string"
)
