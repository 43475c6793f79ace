-- The likeliest buyer of every address, over the scored customers.
SELECT ADDRESS_ID, arg_min(CUSTOMER_ID, place) AS CUSTOMER_ID, arg_min(DECILE, place) AS DECILE, max(P) AS P,
       count(DISTINCT CUSTOMER_ID) AS HOUSEHOLD_CUSTOMERS
FROM (SELECT *, row_number() OVER (PARTITION BY ADDRESS_ID ORDER BY P DESC, CUSTOMER_ID) AS place FROM scores
      WHERE ADDRESS_ID IS NOT NULL AND P IS NOT NULL)
GROUP BY ADDRESS_ID
