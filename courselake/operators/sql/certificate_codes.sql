SELECT certificate_id,
       'CERT-' || lpad(CAST(certificate_id % 100000 AS VARCHAR), 5, '0') AS expected_code,
       certificate_code AS stored_code,
       ('CERT-' || lpad(CAST(certificate_id % 100000 AS VARCHAR), 5, '0')) = certificate_code AS matches
FROM certificates
