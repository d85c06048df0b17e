SELECT * FROM tx_source WHERE tx_hash IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY id DESC) = 1
