-- The documented payment types, in the order of their codes.
SELECT
    unnest(range(7)) AS payment_type_id,
    unnest(['Flex Fare trip', 'Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip'])
        AS payment_type_name
