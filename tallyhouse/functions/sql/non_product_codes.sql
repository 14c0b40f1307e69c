SELECT unnest(['POST', 'DOT', 'C2', 'M', 'B', 'D', 'S', 'BANK CHARGES', 'AMAZONFEE', 'CRUK', 'PADS', 'GIFT'])
