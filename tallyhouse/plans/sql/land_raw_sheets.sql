SELECT invoice, stockcode, description, quantity, invoicedate,
       if(isnan(price), NULL, price) AS price, if(isnan(customer_id), NULL, customer_id) AS customer_id,
       country, source_sheet
FROM (SELECT *, 'Year 2009-2010' AS source_sheet FROM sheet_first_year
      UNION ALL BY NAME
      SELECT *, 'Year 2010-2011' AS source_sheet FROM sheet_second_year)
