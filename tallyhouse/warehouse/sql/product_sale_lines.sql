FROM ${sale_lines}
WHERE upper(stock_code) NOT IN ${non_product_codes}
