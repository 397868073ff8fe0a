"""Column groups shared by the jobs. Column names match the stores' source systems."""

# Sale id, customer id, product id, amount and sale date.
SALE_FIELDS = ("venda_id", "cliente_id", "produto_id", "valor", "data_venda")

# Customer id, name and birth date.
CUSTOMER_FIELDS = ("cliente_id", "nome", "data_nascimento")

# Schema of the sale fields in the ledger.
SALE_SCHEMA = "venda_id bigint, cliente_id bigint, produto_id bigint, valor decimal(10,2), data_venda date"
