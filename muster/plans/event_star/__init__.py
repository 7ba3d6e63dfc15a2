"""The event star schema: a second, simpler model whose loads only insert rows that do not exist yet."""
