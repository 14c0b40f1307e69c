SELECT DISTINCT invoice_no, stock_code FROM ${product_sale_lines}
