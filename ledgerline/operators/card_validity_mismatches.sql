-- Cards whose validity disagrees with an Open, Closed or Frozen account; NULL validity disagrees.
SELECT bc.card_id, bc.account_id, a.account_status, bc.validity
FROM bank_cards bc JOIN accounts a ON a.account_id = bc.account_id
WHERE (a.account_status = 'Open' AND bc.validity IS DISTINCT FROM true)
   OR (a.account_status IN ('Closed', 'Frozen') AND bc.validity IS DISTINCT FROM false)
