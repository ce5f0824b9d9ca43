-- Both directions of every pair of patrons, with the handovers between them.
SELECT a, b, count(*) AS handovers
FROM (SELECT unnest([ptnid, issue_ptnid]) AS a, unnest([issue_ptnid, ptnid]) AS b
      FROM (${ticket_redemption_matching}) WHERE is_handover)
GROUP BY a, b
